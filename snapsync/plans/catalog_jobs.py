"""Jobs that join the stored tables: title records, season guide, weekly chart, broken references, distances."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import list_pieces
from ..operators.merge import CHANGED
from ..operators.normalize import dimension_lookup, split_explode
from ..presets import (GENRES, NAME_BASICS, SNAPSHOT_TABLES, TITLE_BASICS, TITLE_EPISODE, TITLE_PRINCIPALS,
                       TITLE_RATINGS)
from ..session import new_run_root, written
from ..sources.catalog import read_table
from ..sources.store import TableStore
from ..spec import ListSpec, TableSpec
from . import sqltext as S
from .list_jobs import FOLDED_GENRE_DIMENSION_SQL, FOLDED_GENRE_ID_LOOKUP_SQL
from .sync import SnapshotSync, StepCounts

YEAR, DIGITS, DECIMAL = r"^[0-9]{4}\z", r"^[0-9]+\z", r"^[0-9]+(\.[0-9]+)?\z"
PERFORMERS = ("actor", "actress")


def synced_tables(spark: SparkSession, folder: str, specs: Sequence[TableSpec], label: str,
                  lists: Sequence[ListSpec] = ()) -> tuple[SnapshotSync, list[StepCounts]]:
    """Sync every snapshot of several tables into one fresh store."""
    sync = SnapshotSync(spark, TableStore(spark, new_run_root(spark, label)), lists=lists)
    sync.reset(specs)
    return sync, sync.apply_tables({s.name: read_table(spark, folder, s.name) for s in specs}, specs)


def title_genres(titles: DataFrame, dimension: DataFrame) -> DataFrame:
    """Distinct (tconst, genre_id, genre_name) of the titles' current genre lists."""
    tokens = split_explode(titles, ["tconst"], "genres", GENRES.max_tokens)
    ids = dimension_lookup(tokens, dimension, GENRES).select("tconst", "genre_id").distinct()
    return ids.join(dimension, "genre_id").select("tconst", "genre_id", "genre_name")


# -- title records ----------------------------------------------------------------------------

# Test-only statement (case and accents folded, see list_jobs): every title with all that belongs to it.
FOLDED_TITLE_CATALOG_SQL = (
    f"WITH b AS ({S.stored(TITLE_BASICS)}), n AS ({S.stored(NAME_BASICS)}), "
    f"g AS (SELECT tconst, list(genre_name ORDER BY genre_id) AS genres FROM (SELECT DISTINCT l.tconst, l.genre_id, "
    f"d.genre_name FROM ({FOLDED_GENRE_ID_LOOKUP_SQL}) l JOIN ({FOLDED_GENRE_DIMENSION_SQL}) d USING (genre_id)) x "
    "GROUP BY tconst), c AS (SELECT p.tconst, list([p.ordering, p.nconst, n.primaryName, p.category, p.characters] "
    f"ORDER BY length(p.ordering), p.ordering) AS credits FROM ({S.stored(TITLE_PRINCIPALS)}) p "
    "LEFT JOIN n ON n.nconst = p.nconst GROUP BY p.tconst) "
    "SELECT b.tconst, b.titleType, b.primaryTitle, b.startYear, coalesce(g.genres, []) AS genres, r.averageRating, "
    "r.numVotes, s.primaryTitle AS seriesTitle, coalesce(c.credits, []) AS credits FROM b "
    f"LEFT JOIN g ON g.tconst = b.tconst LEFT JOIN ({S.stored(TITLE_RATINGS)}) r ON r.tconst = b.tconst "
    f"LEFT JOIN ({S.stored(TITLE_EPISODE)}) e ON e.tconst = b.tconst LEFT JOIN b s ON s.tconst = e.parentTconst "
    "LEFT JOIN c ON c.tconst = b.tconst")


def title_records(titles: DataFrame, genres: DataFrame, ratings: DataFrame, episodes: DataFrame,
                  principals: DataFrame, names: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """One row per title with its genre names, rating, series title and credits.

    Series titles are looked up in ``parents``, or in ``titles`` where these are all titles.
    """
    parents = titles if parents is None else parents
    own_genres = genres.groupBy("tconst").agg(
        F.sort_array(F.collect_list(F.struct("genre_id", "genre_name")))["genre_name"].alias("genres"))
    series = (episodes.select("tconst", F.col("parentTconst").alias("parent"))
                      .join(parents.select(F.col("tconst").alias("parent"), F.col("primaryTitle").alias("seriesTitle")), "parent")
                      .drop("parent"))
    # Credits without a person get a key of their own, which no person has: they spread over all tasks.
    person = F.coalesce("nconst", F.concat(F.lit("\x00"), "tconst"))
    credit = F.struct(F.length("ordering").alias("width"), "ordering", "nconst", "primaryName", "category", "characters")
    credits = (principals.withColumn("person", person)
                         .join(names.select(F.col("nconst").alias("person"), "primaryName"), "person", "left")
                         .groupBy("tconst").agg(F.sort_array(F.collect_list(credit)).alias("credits"))
                         .withColumn("credits", F.transform("credits", lambda c: c.dropFields("width"))))
    joined = titles.drop("genres")
    for part in (own_genres, ratings.select("tconst", "averageRating", "numVotes"), series, credits):
        joined = joined.join(part, "tconst", "left")

    def listed(column: str, source: DataFrame) -> Column:
        return F.coalesce(column, F.array().cast(source.schema[column].dataType)).alias(column)

    return joined.select("tconst", "titleType", "primaryTitle", "startYear", listed("genres", own_genres),
                         "averageRating", "numVotes", "seriesTitle", listed("credits", credits))


def title_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The complete record of every stored title, written as a table and read back."""
    specs = [TITLE_BASICS, NAME_BASICS, TITLE_EPISODE, TITLE_PRINCIPALS, TITLE_RATINGS]
    sync, _ = synced_tables(spark, folder, specs, "title_catalog", [GENRES])
    titles, names, episodes, principals, ratings = map(sync.read, specs)
    records = title_records(titles, title_genres(titles, sync.read_dimension(GENRES)), ratings, episodes, principals, names)
    sync.store.write("title_catalog", records)
    return sync.store.read("title_catalog")


# -- seasons ----------------------------------------------------------------------------------

# Check SQL: every series season by season.
SEASON_GUIDE_SQL = (
    f"WITH b AS ({S.stored(TITLE_BASICS)}), r AS ({S.stored(TITLE_RATINGS)}), e AS ({S.stored(TITLE_EPISODE)}), "
    "x AS (SELECT e.parentTconst, e.seasonNumber, "
    "CASE WHEN regexp_full_match(b.startYear, '[0-9]{4}') THEN CAST(b.startYear AS INTEGER) END AS y, "
    "CASE WHEN regexp_full_match(r.averageRating, '[0-9]+([.][0-9]+)?') THEN CAST(r.averageRating AS DECIMAL(16, 8)) END AS a, "
    "CASE WHEN regexp_full_match(r.numVotes, '[0-9]+') THEN CAST(r.numVotes AS DECIMAL(28, 0)) END AS v "
    "FROM e LEFT JOIN b ON b.tconst = e.tconst LEFT JOIN r ON r.tconst = e.tconst WHERE e.parentTconst IS NOT NULL) "
    "SELECT g.parentTconst, g.seasonNumber, b.primaryTitle AS seriesTitle, episodes, first_year, last_year, "
    "rated_episodes, CAST(total AS DOUBLE) / rated_episodes AS mean_rating, votes FROM ("
    "SELECT parentTconst, seasonNumber, count(*) AS episodes, min(y) AS first_year, max(y) AS last_year, "
    "count(a) AS rated_episodes, sum(a) AS total, CAST(coalesce(sum(v), 0) AS DECIMAL(38, 0)) AS votes "
    "FROM x GROUP BY ALL) g LEFT JOIN b ON b.tconst = g.parentTconst")


def _where(column: str, pattern: str, type_: str) -> Column:
    """The column as a number where it matches the pattern, else null."""
    return F.when(F.col(column).rlike(pattern), F.col(column)).cast(type_)


def season_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and season: episodes, first and last year, rated episodes, mean rating and votes."""
    specs = [TITLE_BASICS, TITLE_EPISODE, TITLE_RATINGS]
    sync, _ = synced_tables(spark, folder, specs, "season_guide")
    titles, episodes, ratings = map(sync.read, specs)
    rows = (episodes.filter(F.col("parentTconst").isNotNull()).select("tconst", "parentTconst", "seasonNumber")
                    .join(titles.select("tconst", _where("startYear", YEAR, "int").alias("year")), "tconst", "left")
                    .join(ratings.select("tconst", _where("averageRating", DECIMAL, "decimal(16,8)").alias("rating"),
                                         _where("numVotes", DIGITS, "decimal(28,0)").alias("n")), "tconst", "left"))
    # Sums of decimals do not depend on the order of the rows.
    seasons = rows.groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("episodes"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count("rating").alias("rated_episodes"), F.sum("rating").cast("double").alias("total"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("decimal(38,0)").alias("votes"))
    names = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("seriesTitle"))
    return seasons.join(names, "parentTconst", "left").select(
        "parentTconst", "seasonNumber", "seriesTitle", "episodes", "first_year", "last_year", "rated_episodes",
        F.when(F.col("rated_episodes") > 0, F.col("total") / F.col("rated_episodes")).alias("mean_rating"), "votes")


# -- weekly chart -----------------------------------------------------------------------------

def _week_sql(week: int) -> str:
    """Gains per genre between two weeks, counted from the first snapshot."""
    def until(n: int) -> str:
        return f"snapshot_date <= (SELECT DISTINCT snapshot_date FROM title_ratings ORDER BY 1 LIMIT 1 OFFSET {n})"

    tokens = S.tokens(S.stored(TITLE_BASICS, until(week)), "tconst", "genres", 3)
    return ("SELECT DISTINCT (SELECT DISTINCT snapshot_date FROM title_ratings ORDER BY 1 LIMIT 1 "
            f"OFFSET {week}) AS snapshot_date, d.genre_id, d.genre_name, n.tconst, "
            "TRY_CAST(n.numVotes AS BIGINT) - TRY_CAST(o.numVotes AS BIGINT) AS gain, TRY_CAST(n.numVotes AS BIGINT) AS votes "
            f"FROM ({S.stored(TITLE_RATINGS, until(week))}) n JOIN ({S.stored(TITLE_RATINGS, until(week - 1))}) o "
            f"ON o.tconst = n.tconst JOIN ({tokens}) t ON t.tconst = n.tconst "
            f"JOIN d ON {S.fold('t.token')} = {S.fold('d.genre_name')} "
            "WHERE regexp_full_match(n.numVotes, '[0-9]+') AND regexp_full_match(o.numVotes, '[0-9]+')")


# Test-only statement (case and accents folded, see list_jobs): the ten largest gains per week and genre.
FOLDED_WEEKLY_RISERS_SQL = (
    f"WITH d AS ({FOLDED_GENRE_DIMENSION_SQL}), g AS ({_week_sql(1)} UNION ALL {_week_sql(2)}) "
    "SELECT snapshot_date, genre_id, CAST(r AS INTEGER) AS rank, genre_name, tconst, gain, votes FROM (SELECT *, "
    "row_number() OVER (PARTITION BY snapshot_date, genre_id ORDER BY gain DESC, tconst) AS r FROM g WHERE gain > 0) x "
    "WHERE r <= 10")


def weekly_risers(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per week and genre, the titles that gained the most votes since the week before.

    Only ratings that a merge changed can have gained, so each week joins its change set with the version
    stored before it.
    """
    sync, counts = synced_tables(spark, folder, [TITLE_RATINGS, TITLE_BASICS], "weekly_risers", [GENRES])
    steps = [c for c in counts if c.table_name == TITLE_RATINGS.name]
    dimension, weeks = sync.read_dimension(GENRES), []
    votes = _where("numVotes", DIGITS, "long")
    for before, step in zip(steps, steps[1:]):
        old = sync.store.read(TITLE_RATINGS.name, TITLE_RATINGS.stored_schema(), before.version)
        gains = (spark.read.parquet(step.changes_path).filter(F.col("change_class") == CHANGED)
                      .select("tconst", votes.alias("votes")).join(old.select("tconst", votes.alias("old")), "tconst")
                      .withColumn("gain", F.col("votes") - F.col("old")).filter("gain > 0"))
        merged = [c.version for c in counts if c.table_name == TITLE_BASICS.name and c.snapshot_date <= step.snapshot_date]
        if merged:
            titles = sync.store.read(TITLE_BASICS.name, TITLE_BASICS.stored_schema(), merged[-1])
            weeks.append(title_genres(titles.select("tconst", "genres").join(gains, "tconst", "left_semi"), dimension)
                         .join(gains, "tconst").withColumn("snapshot_date", F.lit(step.snapshot_date).cast("date")))
    if not weeks:
        return spark.createDataFrame([], "snapshot_date date, genre_id int, rank int, genre_name string, tconst string, "
                                         "gain long, votes long")
    order = Window.partitionBy("snapshot_date", "genre_id").orderBy(F.desc("gain"), "tconst")
    return (reduce(DataFrame.unionByName, weeks).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("snapshot_date", "genre_id", "rank", "genre_name", "tconst", "gain", "votes"))


# -- references -------------------------------------------------------------------------------

# Per table, the columns that name titles or persons; True for lists of ids.
TITLE_REFERENCES = {"title_crew": {"tconst": False}, "title_episode": {"tconst": False, "parentTconst": False},
                    "title_principals": {"tconst": False}, "title_ratings": {"tconst": False},
                    "name_basics": {"knownForTitles": True}}
PERSON_REFERENCES = {"title_principals": {"nconst": False}, "title_crew": {"directors": True, "writers": True}}


def _missing_sql(references: dict[str, dict[str, bool]], target: TableSpec) -> str:
    parts = []
    for name, columns in references.items():
        for column, many in columns.items():
            ids = (f"unnest(list_distinct(list_filter(list_transform(string_split(replace({S.q(column)}, {S.MARKER}, ''), "
                   "','), lambda p: trim(p, ' ')), lambda p: p <> '')))") if many else S.q(column)
            parts.append(f"SELECT '{name}' AS table_name, '{column}' AS column_name, {ids} AS missing_id FROM s_{name}")
    return (f"SELECT table_name, column_name, missing_id, count(*) AS referring_rows FROM ({' UNION ALL '.join(parts)}) r "
            f"WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT {target.key[0]} FROM s_{target.name}) GROUP BY ALL")


# Check SQL: ids in the stored tables that point to no stored title or person.
DANGLING_REFERENCES_SQL = (
    "WITH " + ", ".join(f"s_{s.name} AS ({S.stored(s)})" for s in SNAPSHOT_TABLES) + " "
    + _missing_sql(TITLE_REFERENCES, TITLE_BASICS) + " UNION ALL " + _missing_sql(PERSON_REFERENCES, NAME_BASICS))


def missing_references(tables: dict[str, DataFrame], references: dict[str, dict[str, bool]], target: DataFrame,
                       key: str) -> DataFrame:
    """Ids that ``references`` name and ``target`` lacks, with the number of rows that name them.

    Rows are counted per id first, so an id that many rows name is one row of the join.
    """
    def ids(column: str, many: bool) -> Column:
        found = F.array_distinct(F.transform(list_pieces(column), lambda piece: F.trim(piece))) if many else F.array(column)
        named = F.transform(found, lambda i: F.struct(F.lit(column).alias("column_name"), i.alias("missing_id")))
        return F.coalesce(named, F.array().cast("array<struct<column_name:string,missing_id:string>>"))

    frames = [tables[name].select(F.lit(name).alias("table_name"), F.explode(F.concat(*map(ids, columns, columns.values()))).alias("r"))
                          .select("table_name", "r.*").filter("missing_id <> ''") for name, columns in references.items()]
    counted = (reduce(DataFrame.unionByName, frames).groupBy("table_name", "column_name", "missing_id")
               .agg(F.count(F.lit(1)).alias("referring_rows")))
    return counted.join(target.select(F.col(key).alias("missing_id")), "missing_id", "left_anti").select(
        "table_name", "column_name", "missing_id", "referring_rows")


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in the stored tables that point to no stored title or person."""
    sync, _ = synced_tables(spark, folder, SNAPSHOT_TABLES, "dangling_references")
    tables = {s.name: sync.read(s) for s in SNAPSHOT_TABLES}
    return (missing_references(tables, TITLE_REFERENCES, tables[TITLE_BASICS.name], "tconst")
            .unionByName(missing_references(tables, PERSON_REFERENCES, tables[NAME_BASICS.name], "nconst")))


# -- distances --------------------------------------------------------------------------------

# Check SQL: links from the performer with the most titles to all others.
COLLABORATION_DISTANCE_SQL = (
    f"WITH RECURSIVE c AS (SELECT DISTINCT tconst, nconst FROM ({S.stored(TITLE_PRINCIPALS)}) p "
    "WHERE category IN ('actor', 'actress') AND nconst IS NOT NULL), "
    "walk AS (SELECT * FROM (SELECT nconst, 0 AS distance FROM c GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 1) s "
    "UNION SELECT b.nconst, w.distance + 1 FROM walk w JOIN c a ON a.nconst = w.nconst JOIN c b ON b.tconst = a.tconst "
    "WHERE w.distance < 40) SELECT nconst, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY nconst")


def distances_from_most_credited(credits: DataFrame, work_dir: str) -> DataFrame:
    """Per reachable person, the smallest number of shared titles from the one with the most titles.

    ``credits`` holds distinct (tconst, nconst).  The search goes by turns from persons to their titles and
    from titles to their persons, each title once, so no pairs of persons are formed.  Every turn is written.
    """
    spark = credits.sparkSession
    people, titles, distance = f"{work_dir}/people", f"{work_dir}/titles", 0

    def reached(path: str, column: str) -> DataFrame:
        return spark.read.schema(f"{column} string, distance int").parquet(path)

    (credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "nconst").limit(1)
            .select("nconst").write.parquet(f"{people}/distance=0"))
    spark.createDataFrame([], "tconst string").write.parquet(f"{titles}/distance=0")
    while not (newest := spark.read.schema("nconst string").parquet(f"{people}/distance={distance}")).isEmpty():
        distance += 1
        (credits.join(newest, "nconst").select("tconst").distinct()
                .join(reached(titles, "tconst"), "tconst", "left_anti").write.parquet(f"{titles}/distance={distance}"))
        found = spark.read.schema("tconst string").parquet(f"{titles}/distance={distance}")
        (credits.join(found, "tconst").select("nconst").distinct()
                .join(reached(people, "nconst"), "nconst", "left_anti").write.parquet(f"{people}/distance={distance}"))
    return reached(people, "nconst")


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """How many shared titles separate each actor or actress from the most credited one."""
    sync, _ = synced_tables(spark, folder, [TITLE_PRINCIPALS], "collaboration_distance")
    credits = (sync.read(TITLE_PRINCIPALS).filter(F.col("category").isin(*PERFORMERS) & F.col("nconst").isNotNull())
                   .select("tconst", "nconst").distinct())
    return distances_from_most_credited(written(credits, "credits"), new_run_root(spark, "distances"))
