"""Jobs that feed what users see: changed title records for search indexes, and titles to watch next."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.normalize import dimension_lookup, split_explode
from ..operators.overlap import most_similar
from ..presets import GENRES, NAME_BASICS, TITLE_BASICS, TITLE_EPISODE, TITLE_PRINCIPALS, TITLE_RATINGS
from ..spec import TableSpec
from . import sqltext as S
from .catalog_jobs import synced_tables
from .sync import SnapshotSync, StepCounts

RECORD_TABLES = (TITLE_BASICS, NAME_BASICS, TITLE_EPISODE, TITLE_PRINCIPALS, TITLE_RATINGS)

# Check SQL: all pairs of titles that share a person, the ten most similar per title.
SIMILAR_TITLES_SQL = (
    f"WITH p AS (SELECT DISTINCT tconst, nconst FROM ({S.stored(TITLE_PRINCIPALS)}) s WHERE nconst IS NOT NULL), "
    "n AS (SELECT tconst, count(*) AS n FROM p GROUP BY tconst), "
    "s AS (SELECT a.tconst, b.tconst AS other, count(*) AS shared FROM p a JOIN p b ON b.nconst = a.nconst "
    "AND b.tconst <> a.tconst GROUP BY ALL), "
    "j AS (SELECT s.*, shared / (a.n + b.n - shared) AS similarity FROM s JOIN n a ON a.tconst = s.tconst "
    "JOIN n b ON b.tconst = s.other) "
    "SELECT tconst, CAST(r AS INTEGER) AS rank, other AS similar_tconst, shared, similarity FROM (SELECT *, "
    "row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, other) AS r FROM j) x WHERE r <= 10")


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """For every title, the ten others whose credited people overlap most."""
    sync, _ = synced_tables(spark, folder, [TITLE_PRINCIPALS], "similar_titles")
    return most_similar(sync.read(TITLE_PRINCIPALS).select("tconst", "nconst"), "tconst", "nconst")


# -- changed records --------------------------------------------------------------------------

# Columns of a title's record with their types, in the order of the catalogue.
RECORD_TYPES = {
    "titleType": "string", "primaryTitle": "string", "startYear": "string", "genres": "array<string>",
    "averageRating": "string", "numVotes": "string", "seriesTitle": "string",
    "credits": "array<struct<ordering:string,nconst:string,primaryName:string,category:string,characters:string>>"}


def stored_versions(sync: SnapshotSync, counts: Sequence[StepCounts], spec: TableSpec, *columns: str) -> DataFrame:
    """Every version of a table's rows that a merge stored, with the number of its snapshot date as ``since``.

    Merges delete nothing, so a version stands until the next one of its key.
    """
    dates = sorted({c.snapshot_date for c in counts})
    steps = [sync.spark.read.schema(spec.stored_schema()).parquet(c.changes_path)
                 .select(F.lit(dates.index(c.snapshot_date)).alias("since"), *columns)
             for c in counts if c.table_name == spec.name]
    return reduce(DataFrame.unionByName, steps or [sync.read(spec).limit(0).select(F.lit(0).alias("since"), *columns)])


def gathered(versions: DataFrame, key: str, name: str) -> DataFrame:
    """One row per ``key`` with its versions, oldest first."""
    values = [c for c in versions.columns if c != key]
    return versions.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*values))).alias(name))


def standing(versions: str | Column, turn: Column) -> Column:
    """The newest of some gathered versions that was stored by ``turn``, null if there is none."""
    return F.try_element_at(F.filter(versions, lambda v: v["since"] <= turn), F.lit(-1))


def title_histories(sync: SnapshotSync, counts: Sequence[StepCounts]) -> DataFrame:
    """One row per title with all versions of what its record is made of.

    Each stored version travels once to its person or series and once to its title, however many dates there are.
    """
    def versions(spec: TableSpec, *columns: str) -> DataFrame:
        return stored_versions(sync, counts, spec, *columns)

    def linked(column: str) -> Column:
        # Rows without a link get a key of their own, which nothing has: they spread over all tasks.
        return F.coalesce(column, F.concat(F.lit("\x00"), "tconst")).alias("link")

    titles = gathered(versions(TITLE_BASICS, "tconst", "titleType", "primaryTitle", "startYear"), "tconst", "titles")
    # A genre keeps its id and name for good, so the newest dimension serves every date.
    dimension = sync.read_dimension(GENRES)
    tokens = split_explode(versions(TITLE_BASICS, "tconst", "genres"), ["tconst", "since"], "genres", GENRES.max_tokens)
    genres = (dimension_lookup(tokens, dimension, GENRES).join(dimension, "genre_id").groupBy("tconst")
              .agg(F.sort_array(F.collect_set(F.struct("since", "genre_id", "genre_name"))).alias("genre_names")))
    ratings = gathered(versions(TITLE_RATINGS, "tconst", "averageRating", "numVotes"), "tconst", "ratings")
    parents = gathered(versions(TITLE_BASICS, "tconst", "primaryTitle").withColumnRenamed("tconst", "link"), "link", "names")
    series = gathered(versions(TITLE_EPISODE, "tconst", "parentTconst").select("since", "tconst", linked("parentTconst"))
                      .join(parents, "link", "left").drop("link"), "tconst", "series")
    persons = gathered(versions(NAME_BASICS, "nconst", "primaryName").withColumnRenamed("nconst", "link"), "link", "names")
    credits = (versions(TITLE_PRINCIPALS, "tconst", "ordering", "nconst", "category", "characters")
               .withColumn("link", linked("nconst")).join(persons, "link", "left").groupBy("tconst")
               .agg(F.sort_array(F.collect_list(F.struct(F.length("ordering").alias("width"), "ordering", "since", "nconst",
                                                         "names", "category", "characters"))).alias("people")))
    return reduce(lambda all_, part: all_.join(part, "tconst", "left"), [genres, ratings, series, credits], titles)


def record_at(turn: Column) -> dict[str, Column]:
    """The columns of a title's record as they stood after the date numbered ``turn``, from its history."""
    title, rating = standing("titles", turn), standing("ratings", turn)

    def stands(credit: Column, place: Column) -> Column:
        after = F.get("people", place + 1)  # versions of a credit stand side by side
        replaced = (after["ordering"] == credit["ordering"]) & (after["since"] <= turn)
        return (credit["since"] <= turn) & ~F.coalesce(replaced, F.lit(False))

    def shown(credit: Column) -> Column:
        return F.struct(credit["ordering"].alias("ordering"), credit["nconst"].alias("nconst"),
                        standing(credit["names"], turn)["primaryName"].alias("primaryName"),
                        credit["category"].alias("category"), credit["characters"].alias("characters"))

    own_genres = F.filter("genre_names", lambda g: g["since"] == title["since"])
    values = {
        **{c: title[c] for c in ("titleType", "primaryTitle", "startYear")},
        "genres": F.coalesce(F.transform(own_genres, lambda g: g["genre_name"]), F.array().cast(RECORD_TYPES["genres"])),
        **{c: rating[c] for c in ("averageRating", "numVotes")},
        "seriesTitle": standing(standing("series", turn)["names"], turn)["primaryTitle"],
        "credits": F.coalesce(F.transform(F.filter("people", stands), shown), F.array().cast(RECORD_TYPES["credits"]))}
    return {c: values[c] for c in RECORD_TYPES}


def record_updates(histories: DataFrame) -> DataFrame:
    """Per title and date number (``turn``), the records that are new or differ from those before, with the columns
    that differ.

    Only dates at which a part of the record got a new version are looked at.
    """
    def since(versions: str | Column) -> Column:
        return F.coalesce(F.transform(versions, lambda v: v["since"]), F.array().cast("array<int>"))

    def linked_since(versions: str) -> Column:
        return F.coalesce(F.flatten(F.transform(versions, lambda v: since(v["names"]))), F.array().cast("array<int>"))

    turns = F.array_distinct(F.concat(*map(since, ("titles", "ratings", "series", "people")),
                                      *map(linked_since, ("series", "people"))))
    first = F.get("titles", F.lit(0))["since"]
    rows = histories.select("*", F.explode(F.filter(turns, lambda t: t >= first)).alias("turn"))
    new, old = record_at(F.col("turn")), record_at(F.col("turn") - 1)
    both = rows.select("tconst", "turn", (first == F.col("turn")).alias("is_new"), *[v.alias(c) for c, v in new.items()],
                       F.struct(*[v.alias(c) for c, v in old.items()]).alias("old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in RECORD_TYPES]))
    return (both.withColumn("changed_columns", F.when(~F.col("is_new"), differing))
                .filter("changed_columns IS NULL OR size(changed_columns) > 0")
                .select("turn", "tconst", "changed_columns", *RECORD_TYPES))


def catalog_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly sync, the title records that are new or changed, each week written as a set of its own."""
    sync, counts = synced_tables(spark, folder, RECORD_TABLES, "catalog_updates", [GENRES])
    dates, path = sorted({c.snapshot_date for c in counts}), sync.store.table_path("catalog_updates")
    snapshot_date = F.get(F.array(*map(F.lit, dates)).cast("array<date>"), F.col("turn")).alias("snapshot_date")
    updates = record_updates(title_histories(sync, counts)).select(snapshot_date, "tconst", "changed_columns", *RECORD_TYPES)
    updates.write.partitionBy("snapshot_date").parquet(path)
    schema = T.StructType([*updates.schema.fields[1:], updates.schema.fields[0]])
    return spark.read.schema(schema).parquet(path).select(*updates.columns)
