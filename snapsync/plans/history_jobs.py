"""History jobs: snapshot comparisons, change feeds, version history, stale rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import hash_hex
from ..operators.history import (changed_columns, consecutive_pairs, opened_versions, pair_snapshots, snapshot_diff,
                                 with_validity)
from ..operators.quality import row_key
from ..presets import SNAPSHOT_TABLES, TITLE_BASICS, TITLE_RATINGS
from ..session import new_run_root
from ..sources.catalog import read_table
from ..sources.store import TableStore
from ..spec import HASH_COLUMN
from .prepare import prepare_snapshots
from .sync import SnapshotSync, snapshot_dates
from . import sqltext as S

# Check SQL: per snapshot, titles inserted or replaced, canonical text in place of row_hash.
TITLE_CHANGE_FEED_CANONICAL_SQL = (
    "SELECT snapshot_date, tconst, CASE WHEN prev IS NULL THEN 'new' ELSE 'changed' END AS change_class, "
    "canonical AS row_hash FROM (SELECT snapshot_date, tconst, canonical, lag(canonical) OVER "
    "(PARTITION BY tconst ORDER BY snapshot_date) AS prev FROM (" + S.prepared(TITLE_BASICS) + ") p) q "
    "WHERE prev IS NULL OR prev <> canonical")

# Check SQL: rating versions with their validity, canonical text in place of row_hash.
RATINGS_HISTORY_CANONICAL_SQL = (
    "SELECT tconst, snapshot_date AS valid_from, lead(snapshot_date) OVER (PARTITION BY tconst "
    "ORDER BY snapshot_date) AS valid_to, lead(snapshot_date) OVER (PARTITION BY tconst ORDER BY snapshot_date) "
    "IS NULL AS is_current, averageRating, numVotes, canonical AS row_hash FROM ("
    "SELECT *, lag(canonical) OVER (PARTITION BY tconst ORDER BY snapshot_date) AS prev FROM ("
    + S.prepared(TITLE_RATINGS) + ") p) q WHERE prev IS NULL OR prev <> canonical")

# Check SQL: titles added, removed and changed between consecutive snapshots.
TITLE_SNAPSHOT_DIFF_SQL = (
    "WITH p AS (" + S.prepared(TITLE_BASICS) + "), "
    "d AS (SELECT snapshot_date AS f, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS t "
    "FROM (SELECT DISTINCT snapshot_date FROM title_basics) x), "
    "a AS (SELECT d.f, d.t, p.tconst, p.canonical FROM d JOIN p ON p.snapshot_date = d.f WHERE d.t IS NOT NULL), "
    "b AS (SELECT d.f, d.t, p.tconst, p.canonical FROM d JOIN p ON p.snapshot_date = d.t WHERE d.t IS NOT NULL) "
    "SELECT coalesce(a.f, b.f) AS from_snapshot, coalesce(a.t, b.t) AS to_snapshot, "
    "coalesce(a.tconst, b.tconst) AS tconst, "
    "CASE WHEN a.tconst IS NULL THEN 'added' WHEN b.tconst IS NULL THEN 'removed' ELSE 'changed' END AS change "
    "FROM a FULL OUTER JOIN b ON a.t = b.t AND a.tconst = b.tconst "
    "WHERE a.tconst IS NULL OR b.tconst IS NULL OR a.canonical <> b.canonical")

# Check SQL: the columns whose values changed, for titles changed between consecutive snapshots.
TITLE_CHANGED_COLUMNS_SQL = (
    "WITH p AS (" + S.prepared(TITLE_BASICS) + "), "
    "d AS (SELECT snapshot_date AS f, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS t "
    "FROM (SELECT DISTINCT snapshot_date FROM title_basics) x) "
    "SELECT d.t AS to_snapshot, a.tconst, list_filter([" + ", ".join(
        f"CASE WHEN a.{S.q(c)} IS DISTINCT FROM b.{S.q(c)} THEN '{c}' END" for c in TITLE_BASICS.values)
    + "], lambda x: x IS NOT NULL) AS changed_columns "
    "FROM d JOIN p a ON a.snapshot_date = d.f JOIN p b ON b.snapshot_date = d.t AND a.tconst = b.tconst "
    "WHERE a.canonical <> b.canonical")

# Check SQL: stored keys absent from the latest snapshot, with the last snapshot holding them.
STALE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, concat_ws(chr(31), {', '.join(S.q(k) for k in s.key)}) AS row_key, "
    f"max(snapshot_date) AS last_seen FROM ({S.prepared(s)}) p GROUP BY {', '.join(S.q(k) for k in s.key)} "
    f"HAVING max(snapshot_date) < (SELECT max(snapshot_date) FROM ("
    + " UNION ALL ".join(f"SELECT snapshot_date FROM {t.name}" for t in SNAPSHOT_TABLES) + ") a)"
    for s in SNAPSHOT_TABLES)


def _paired_titles(spark: SparkSession, folder: str) -> DataFrame:
    source = read_table(spark, folder, TITLE_BASICS.name)
    pairs = consecutive_pairs(spark, snapshot_dates(source))
    return pair_snapshots(prepare_snapshots(source, TITLE_BASICS), pairs, TITLE_BASICS)


def title_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Titles added, removed and changed between consecutive weekly snapshots."""
    return snapshot_diff(_paired_titles(spark, folder), TITLE_BASICS)


def title_changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For titles changed between consecutive snapshots, the columns whose values changed."""
    return changed_columns(_paired_titles(spark, folder), TITLE_BASICS)


def title_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, the titles each sync inserted or replaced, with their new hash."""
    source = read_table(spark, folder, TITLE_BASICS.name)
    sync = SnapshotSync(spark, TableStore(spark, new_run_root(spark, "change_feed")), lists=())
    sync.reset([TITLE_BASICS])
    counts = sync.apply_all(TITLE_BASICS, source)
    return sync.changes(TITLE_BASICS, counts).select(
        "snapshot_date", "tconst", "change_class", hash_hex(F.col(HASH_COLUMN)).alias(HASH_COLUMN))


HISTORY = "title_ratings_history"


def ratings_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version of each rating with the snapshots it was valid for.

    Each merge appends the versions it starts; stored versions are never written again.  A version ends
    where its key's next one starts, which is worked out on reading.
    """
    spec = TITLE_RATINGS
    source = read_table(spark, folder, spec.name)
    store = TableStore(spark, new_run_root(spark, "scd2_history"))
    sync = SnapshotSync(spark, store, lists=())
    sync.reset([spec])
    schema = T.StructType([T.StructField(k, T.StringType(), False) for k in spec.key]
                          + [T.StructField("valid_from", T.DateType(), False)]
                          + [T.StructField(c, T.StringType(), True) for c in spec.values]
                          + [T.StructField(HASH_COLUMN, T.BinaryType(), False)])
    store.reset(HISTORY, schema)
    for d in snapshot_dates(source):
        step = sync.apply(spec, source.filter(F.col("snapshot_date") == F.lit(d)), d)
        if step.new + step.changed:
            store.append(HISTORY, opened_versions(spark.read.parquet(step.changes_path), spec, d))
    hist = with_validity(store.read_growing(HISTORY, schema), spec)
    return hist.select(*spec.key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                       *spec.values, hash_hex(F.col(HASH_COLUMN)).alias(HASH_COLUMN))


def stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys absent from the latest snapshot, with the last snapshot that held them."""
    sources = {s.name: read_table(spark, folder, s.name) for s in SNAPSHOT_TABLES}
    latest = max(max(snapshot_dates(df)) for df in sources.values())
    frames = []
    for spec in SNAPSHOT_TABLES:
        prepared = prepare_snapshots(sources[spec.name], spec)
        seen = prepared.groupBy(*spec.key).agg(F.max("snapshot_date").alias("last_seen"))
        frames.append(seen.filter(F.col("last_seen") < F.lit(latest))
                          .select(F.lit(spec.name).alias("table_name"), row_key(spec).alias("row_key"), "last_seen"))
    return reduce(DataFrame.unionByName, frames)
