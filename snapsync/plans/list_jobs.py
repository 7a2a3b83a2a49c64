"""Jobs over list columns: genre, profession and people bridges and their dimensions.

Each job syncs the source table snapshot by snapshot into a fresh store and
grows its dimension and bridge after every merge, exactly as a weekly run
does, then reads the stored result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import collated, list_pieces
from ..operators.normalize import dimension_lookup, split_explode, token_classes
from ..presets import (DIRECTORS, GENRES, GENRES_ALL_TOKENS, KNOWN_FOR, NAME_BASICS, PROFESSIONS,
                       TITLE_BASICS, TITLE_CREW, WRITERS)
from ..session import new_run_root
from ..sources.catalog import read_table
from ..sources.store import TableStore
from ..spec import ListSpec, TableSpec
from .sync import SnapshotSync, snapshot_dates
from . import sqltext as S

_FIRST_TWO_TITLES = ("snapshot_date IN (SELECT snapshot_date FROM (SELECT DISTINCT snapshot_date FROM title_basics) d "
                     "ORDER BY snapshot_date LIMIT 2)")

# Check SQL: (tconst, nconst) director pairs over every stored version.
TITLE_DIRECTOR_BRIDGE_SQL = S.grown_pairs(TITLE_CREW, "tconst", "directors", "nconst")

# Check SQL: (tconst, nconst) writer pairs over every stored version.
TITLE_WRITER_BRIDGE_SQL = S.grown_pairs(TITLE_CREW, "tconst", "writers", "nconst")

# Check SQL: (nconst, tconst) known-for pairs over every stored version.
KNOWN_FOR_BRIDGE_SQL = S.grown_pairs(NAME_BASICS, "nconst", "knownForTitles", "tconst")

# Test-only statements: they fold case and accents with lower(strip_accents()), which agrees with the
# ICU primary-strength collation on accented Latin text and keeps other scripts apart.
FOLDED_GENRE_DIMENSION_SQL = S.grown_dimension(TITLE_BASICS, "tconst", "genres", 3, "genre_id", "genre_name")
FOLDED_GENRE_DIMENSION_ALL_TOKENS_SQL = S.grown_dimension(TITLE_BASICS, "tconst", "genres", None, "genre_id",
                                                          "genre_name")
FOLDED_GENRE_BRIDGE_SQL = S.grown_bridge(TITLE_BASICS, "tconst", "genres", 3, "genre_id", "genre_name")
FOLDED_PROFESSION_DIMENSION_SQL = S.grown_dimension(NAME_BASICS, "nconst", "primaryProfession", None,
                                                    "profession_id", "profession_name")
FOLDED_PERSON_PROFESSION_BRIDGE_SQL = S.grown_bridge(NAME_BASICS, "nconst", "primaryProfession", None,
                                                     "profession_id", "profession_name")
_CURRENT_TOKENS = S.tokens(S.stored(TITLE_BASICS), "tconst", "genres", 3)
FOLDED_DISTINCT_GENRES_SQL = (
    f"SELECT min(token) AS genre_name, count(DISTINCT token) AS spellings, count(DISTINCT tconst) AS titles "
    f"FROM ({_CURRENT_TOKENS}) t GROUP BY {S.fold('token')}")
FOLDED_GENRE_SPELLING_VARIANTS_SQL = (
    f"WITH t AS ({_CURRENT_TOKENS}), c AS (SELECT {S.fold('token')} AS k, min(token) AS genre_name FROM t "
    f"GROUP BY 1 HAVING count(DISTINCT token) > 1) SELECT t.token, c.genre_name, count(DISTINCT t.tconst) AS titles "
    f"FROM t JOIN c ON {S.fold('t.token')} = c.k GROUP BY t.token, c.genre_name")
FOLDED_GENRE_ID_LOOKUP_SQL = (
    f"SELECT DISTINCT t.tconst, t.token, d.genre_id FROM ({_CURRENT_TOKENS}) t "
    f"JOIN ({FOLDED_GENRE_DIMENSION_SQL}) d ON {S.fold('t.token')} = {S.fold('d.genre_name')}")
FOLDED_STALE_GENRE_PAIRS_SQL = (
    f"SELECT * FROM ({FOLDED_GENRE_BRIDGE_SQL}) b EXCEPT "
    f"SELECT tconst, genre_id FROM ({FOLDED_GENRE_ID_LOOKUP_SQL}) l")
FOLDED_TITLES_BY_GENRE_SQL = (
    f"SELECT tconst, primaryTitle, genres FROM ({S.stored(TITLE_BASICS)}) s WHERE tconst IN "
    f"(SELECT tconst FROM ({_CURRENT_TOKENS}) t WHERE {S.fold('token')} = 'comedy')")

# Check SQL: titles per genre token (binary) after the first two snapshots.
GENRE_TITLE_COUNTS_SQL = (
    "SELECT token, count(DISTINCT tconst) AS titles FROM ("
    + S.tokens(S.stored(TITLE_BASICS, _FIRST_TWO_TITLES), "tconst", "genres", 3) + ") t GROUP BY token")


def synced(spark: SparkSession, folder: str, spec: TableSpec, lists: Sequence[ListSpec] = (),
           label: str = "sync", dates: Sequence | None = None) -> SnapshotSync:
    """Sync every snapshot of one table (or the given dates) into a fresh store."""
    source = read_table(spark, folder, spec.name)
    sync = SnapshotSync(spark, TableStore(spark, new_run_root(spark, label)), lists=lists)
    sync.reset([spec])
    sync.apply_all(spec, source, dates)
    return sync


def genre_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """After applying the second snapshot, the number of stored titles per genre token (binary)."""
    source = read_table(spark, folder, TITLE_BASICS.name)
    first_two = snapshot_dates(source)[:2]
    sync = synced(spark, folder, TITLE_BASICS, label="genre_title_counts", dates=first_two)
    tokens = split_explode(sync.read(TITLE_BASICS), ["tconst"], "genres", GENRES.max_tokens)
    return tokens.groupBy("token").agg(F.count_distinct("tconst").alias("titles"))


def _dimension(spark, folder, spec, ls, label) -> DataFrame:
    sync = synced(spark, folder, spec, lists=[ls], label=label)
    return sync.read_dimension(ls).select(ls.id_column, ls.name_column)


def _bridge(spark, folder, spec, ls, label) -> DataFrame:
    sync = synced(spark, folder, spec, lists=[ls], label=label)
    return sync.read_bridge(ls)


def genre_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """genres after all snapshots: one stable id per genre class (first three places)."""
    return _dimension(spark, folder, TITLE_BASICS, GENRES, "genre_dimension")


def genre_dimension_all_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The genre dimension grown from every place of each list."""
    return _dimension(spark, folder, TITLE_BASICS, GENRES_ALL_TOKENS, "genre_dimension_all_tokens")


def genre_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """title_genres after all snapshots: (tconst, genre_id) pairs, growing only."""
    return _bridge(spark, folder, TITLE_BASICS, GENRES, "genre_bridge")


def profession_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Professions with stable ids, grown like genres from every listed profession."""
    return _dimension(spark, folder, NAME_BASICS, PROFESSIONS, "profession_dimension")


def person_profession_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """(nconst, profession_id) pairs, growing only."""
    return _bridge(spark, folder, NAME_BASICS, PROFESSIONS, "person_profession_bridge")


def title_director_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """(tconst, nconst) pairs of title directors, growing only."""
    return _bridge(spark, folder, TITLE_CREW, DIRECTORS, "title_director_bridge")


def title_writer_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """(tconst, nconst) pairs of title writers, growing only."""
    return _bridge(spark, folder, TITLE_CREW, WRITERS, "title_writer_bridge")


def known_for_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """(nconst, tconst) pairs of the titles each person is known for, growing only."""
    return _bridge(spark, folder, NAME_BASICS, KNOWN_FOR, "known_for_bridge").select("nconst", "tconst")


def _stored_tokens(sync: SnapshotSync, ls: ListSpec) -> DataFrame:
    spec = TITLE_BASICS if ls.table == TITLE_BASICS.name else NAME_BASICS
    return split_explode(sync.read(spec), [ls.owner], ls.column, ls.max_tokens)


def distinct_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genre classes over all stored titles: smallest spelling, spellings, titles."""
    sync = synced(spark, folder, TITLE_BASICS, label="distinct_genres")
    classes = token_classes(_stored_tokens(sync, GENRES), "tconst", GENRES.collation)
    return classes.select(F.col("name").alias("genre_name"), "spellings", F.col("owners").alias("titles"))


def genre_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a genre class that has several, with the spelling the dimension keeps."""
    sync = synced(spark, folder, TITLE_BASICS, label="genre_spelling_variants")
    tokens = _stored_tokens(sync, GENRES).withColumn("_class", collated("token", GENRES.collation))
    classes = (tokens.groupBy("_class")
                     .agg(F.min("token").alias("genre_name"), F.count_distinct("token").alias("_n"))
                     .filter(F.col("_n") > 1))
    per_spelling = tokens.groupBy("_class", "token").agg(F.count_distinct("tconst").alias("titles"))
    return per_spelling.join(classes, "_class").select("token", "genre_name", "titles")


def genre_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored title's current genre tokens with the id of the matching stored genre."""
    sync = synced(spark, folder, TITLE_BASICS, lists=[GENRES], label="genre_id_lookup")
    tokens = _stored_tokens(sync, GENRES).select("tconst", "token").distinct()
    return dimension_lookup(tokens, sync.read_dimension(GENRES), GENRES).select("tconst", "token", "genre_id")


def stale_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge pairs kept from older snapshots whose genre the title no longer carries."""
    sync = synced(spark, folder, TITLE_BASICS, lists=[GENRES], label="stale_genre_pairs")
    tokens = _stored_tokens(sync, GENRES).select("tconst", "token").distinct()
    current = dimension_lookup(tokens, sync.read_dimension(GENRES), GENRES).select("tconst", "genre_id")
    return sync.read_bridge(GENRES).join(current, ["tconst", "genre_id"], "left_anti")


def titles_by_genre(spark: SparkSession, folder: str, genre: str = "comedy") -> DataFrame:
    """Stored titles one of whose current tokens equals ``genre`` ignoring case and accents."""
    sync = synced(spark, folder, TITLE_BASICS, label="titles_by_genre")
    wanted = collated(F.lit(genre), GENRES.collation)
    carries = F.exists(list_pieces("genres", GENRES.max_tokens),
                       lambda piece: collated(F.trim(piece), GENRES.collation) == wanted)
    return sync.read(TITLE_BASICS).filter(carries).select("tconst", "primaryTitle", "genres")
