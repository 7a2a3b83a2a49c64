"""Row-level jobs: canonical text, fingerprints, missing values, list tokens.

These are single-stage plans (scan, project, at most one aggregation); they
never touch the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import canonical_row, row_hash_hex
from ..functions.text import NULL_MARKER, collapse_missing, nth_token, null_sentinel
from ..operators.normalize import split_explode
from ..presets import GENRES, NAME_BASICS, TITLE_BASICS, TITLE_EPISODE, TITLE_PRINCIPALS
from ..sources.catalog import LINE_NO, SNAPSHOT_DATE, distinct_rows, read_table
from .prepare import clean_snapshot, flag_violations, VIOLATIONS
from ..operators.merge import last_row_wins
from .sync import snapshot_dates
from . import sqltext as S

_EP = ", ".join(S.q(c) for c in TITLE_EPISODE.columns)

# Check SQL: canonical text of every distinct title_episode line.
EPISODE_CANONICAL_ROWS_SQL = (
    "SELECT DISTINCT snapshot_date, line_no, tconst, concat_ws(chr(31), "
    + ", ".join(f"CASE WHEN {S.q(c)} IS NULL OR {S.q(c)} = '\\N' THEN '' ELSE {S.q(c)} END"
                for c in TITLE_EPISODE.columns)
    + ") AS canonical FROM title_episode")

# Check SQL: canonical text of every distinct name_basics line (the hash is taken of it).
PERSON_CANONICAL_ROWS_SQL = (
    "SELECT DISTINCT snapshot_date, line_no, nconst, concat_ws(chr(31), "
    + ", ".join(f"coalesce({S.collapse(c)}, '')" for c in NAME_BASICS.columns)
    + ") AS row_hash FROM name_basics")

# Check SQL: title_episode with the null marker turned into null.
EPISODE_NULL_SENTINEL_SQL = (
    "SELECT DISTINCT "
    + ", ".join(f"CASE WHEN {S.q(c)} = '\\N' THEN NULL ELSE {S.q(c)} END AS {S.q(c)}" for c in TITLE_EPISODE.columns)
    + ", snapshot_date, line_no FROM title_episode")

# Check SQL: name_basics with null, '' and the marker collapsed to null.
PERSON_COLLAPSE_MISSING_SQL = (
    "SELECT DISTINCT " + ", ".join(f"{S.collapse(c)} AS {S.q(c)}" for c in NAME_BASICS.columns)
    + ", snapshot_date, line_no FROM name_basics")

# Check SQL: name_basics with null, '' and the marker collapsed to ''.
PERSON_COLLAPSE_MISSING_EMPTY_SQL = (
    "SELECT DISTINCT " + ", ".join(f"coalesce({S.collapse(c)}, '') AS {S.q(c)}" for c in NAME_BASICS.columns)
    + ", snapshot_date, line_no FROM name_basics")

# Check SQL: last accepted line per key of the first title_principals snapshot.
PRINCIPALS_LAST_ROW_WINS_SQL = (
    "SELECT tconst, ordering, nconst, category, job, characters, line_no FROM ("
    "SELECT *, row_number() OVER (PARTITION BY tconst, ordering ORDER BY line_no DESC) AS rn FROM ("
    "SELECT line_no, " + ", ".join(f"{S.collapse(c)} AS {S.q(c)}" for c in TITLE_PRINCIPALS.columns)
    + " FROM title_principals WHERE snapshot_date = (SELECT min(snapshot_date) FROM title_principals)) c "
    "WHERE " + S.valid(TITLE_PRINCIPALS) + ") r WHERE rn = 1")

_LATEST = "snapshot_date = (SELECT max(snapshot_date) FROM {t})"

# Check SQL: the second piece of each person's profession list (last piece when shorter).
PROFESSION_NTH_TOKEN_SQL = (
    "SELECT nconst, CASE WHEN primaryProfession IS NULL THEN NULL "
    "WHEN len(string_split(primaryProfession, ',')) >= 2 THEN trim(string_split(primaryProfession, ',')[2], ' ') "
    "ELSE trim(string_split(primaryProfession, ',')[-1], ' ') END AS token FROM ("
    + S.prepared(NAME_BASICS, _LATEST.format(t="name_basics")) + ") p")

# Check SQL: genre tokens of the latest title snapshot, first three places.
GENRE_TOKENS_SQL = S.tokens(S.prepared(TITLE_BASICS, _LATEST.format(t="title_basics")), "tconst", "genres", 3)

# Check SQL: genre tokens of the latest title snapshot, every place.
ALL_GENRE_TOKENS_SQL = S.tokens(S.prepared(TITLE_BASICS, _LATEST.format(t="title_basics")), "tconst", "genres", None)


def episode_canonical_rows(spark: SparkSession, folder: str) -> DataFrame:
    """title_episode rows with their canonical text (null, '' and the marker as '')."""
    df = distinct_rows(read_table(spark, folder, TITLE_EPISODE.name))
    return df.select(SNAPSHOT_DATE, LINE_NO, "tconst",
                     canonical_row(TITLE_EPISODE.columns, NULL_MARKER).alias("canonical"))


def person_row_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """name_basics rows with the 16-hex-digit XXH64 of their canonical text."""
    df = distinct_rows(read_table(spark, folder, NAME_BASICS.name))
    return df.select(SNAPSHOT_DATE, LINE_NO, "nconst",
                     row_hash_hex(NAME_BASICS.columns, NULL_MARKER).alias("row_hash"))


def episode_null_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """title_episode with cells that are exactly the null marker turned into nulls."""
    df = distinct_rows(read_table(spark, folder, TITLE_EPISODE.name))
    return df.select(*[null_sentinel(c).alias(c) for c in TITLE_EPISODE.columns], SNAPSHOT_DATE, LINE_NO)


def _collapsed_people(spark: SparkSession, folder: str, missing: str) -> DataFrame:
    df = distinct_rows(read_table(spark, folder, NAME_BASICS.name))
    return df.select(*[collapse_missing(c, missing).alias(c) for c in NAME_BASICS.columns],
                     SNAPSHOT_DATE, LINE_NO)


def person_collapse_missing(spark: SparkSession, folder: str) -> DataFrame:
    """name_basics with null, '' and the marker stored as null."""
    return _collapsed_people(spark, folder, "null")


def person_collapse_missing_empty(spark: SparkSession, folder: str) -> DataFrame:
    """name_basics with null, '' and the marker stored as ''."""
    return _collapsed_people(spark, folder, "empty")


def principals_last_row_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The first snapshot of title_principals reduced to its last accepted line per key."""
    source = read_table(spark, folder, TITLE_PRINCIPALS.name)
    first = snapshot_dates(source)[0]
    flagged = flag_violations(clean_snapshot(source.filter(F.col(SNAPSHOT_DATE) == F.lit(first)),
                                             TITLE_PRINCIPALS), TITLE_PRINCIPALS)
    valid = flagged.filter(F.size(VIOLATIONS) == 0)
    return last_row_wins(valid, TITLE_PRINCIPALS.key, [LINE_NO], TITLE_PRINCIPALS.columns)


def _latest_prepared(spark: SparkSession, folder: str, spec):
    from .prepare import prepare_snapshot
    source = read_table(spark, folder, spec.name)
    last = snapshot_dates(source)[-1]
    return prepare_snapshot(source.filter(F.col(SNAPSHOT_DATE) == F.lit(last)), spec).rows


def profession_nth_token(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Piece ``n`` of each person's profession list in the latest snapshot (last piece if shorter)."""
    rows = _latest_prepared(spark, folder, NAME_BASICS)
    return rows.select("nconst", nth_token("primaryProfession", n).alias("token"))


def _genre_tokens(spark: SparkSession, folder: str, max_tokens) -> DataFrame:
    rows = _latest_prepared(spark, folder, TITLE_BASICS)
    return split_explode(rows, ["tconst"], "genres", max_tokens)


def genre_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned genre tokens of the latest snapshot, first three places only."""
    return _genre_tokens(spark, folder, GENRES.max_tokens)


def all_genre_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned genre tokens of the latest snapshot, every place."""
    return _genre_tokens(spark, folder, None)
