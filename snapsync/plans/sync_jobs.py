"""Sync jobs: the six table syncs, the first load, weekly runs and their reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import change_detection, guarded_upsert
from ..presets import (DEFAULT_LISTS, NAME_BASICS, SNAPSHOT_TABLES, TITLE_BASICS, TITLE_CREW, TITLE_EPISODE,
                       TITLE_PRINCIPALS, TITLE_RATINGS)
from ..session import new_run_root
from ..sources.catalog import read_table
from ..sources.layout import write_lookup_layouts
from ..sources.store import TableStore
from ..spec import HASH_COLUMN, TableSpec
from .list_jobs import synced
from .prepare import prepare_snapshot
from .sync import LOAD_REPORT, SnapshotSync, snapshot_dates, stored_hex, stored_keys_frame
from . import sqltext as S

_DATES = "(SELECT DISTINCT snapshot_date FROM {t})"
_FIRST = "snapshot_date = (SELECT min(snapshot_date) FROM {t})"
_SECOND = ("snapshot_date = (SELECT min(snapshot_date) FROM {t} "
           "WHERE snapshot_date > (SELECT min(snapshot_date) FROM {t}))")
_FIRST_TWO = f"({_FIRST} OR {_SECOND})"


def _cols(spec) -> str:
    return ", ".join(S.q(c) for c in spec.columns)


# Check SQL per table: the stored rows after every snapshot, canonical text in place of row_hash.
SYNCED_TABLE_CANONICAL_SQL = {
    s.name: f"SELECT {_cols(s)}, canonical AS row_hash FROM ({S.stored(s)}) t" for s in SNAPSHOT_TABLES}


def _keys_sql(where_for) -> str:
    return " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, concat_ws(chr(31), {', '.join(S.q(k) for k in s.key)}) AS row_key, "
        f"canonical AS row_hash FROM ({S.stored(s, where_for(s.name))}) t" for s in SNAPSHOT_TABLES)


# Check SQL: stored keys after the first load, canonical text in place of row_hash.
FIRST_LOAD_CANONICAL_SQL = _keys_sql(lambda t: _FIRST.format(t=t))

# Check SQL: stored keys after every snapshot, canonical text in place of row_hash.
ALL_SNAPSHOTS_CANONICAL_SQL = _keys_sql(lambda t: "TRUE")

# Check SQL: second-snapshot titles classed against the titles stored after the first.
TITLE_CHANGE_DETECTION_SQL = (
    f"WITH p AS ({S.prepared(TITLE_BASICS)}) "
    "SELECT i.tconst, CASE WHEN s.tconst IS NULL THEN 'new' WHEN s.canonical <> i.canonical THEN 'changed' "
    "ELSE 'unchanged' END AS change_class FROM p i LEFT JOIN p s ON s.tconst = i.tconst AND s."
    + _FIRST.format(t="title_basics") + " WHERE i." + _SECOND.format(t="title_basics"))

# Check SQL: ratings after the first two snapshots, canonical text in place of row_hash.
RATINGS_UPSERT_CANONICAL_SQL = (
    f"SELECT {_cols(TITLE_RATINGS)}, canonical AS row_hash "
    f"FROM ({S.stored(TITLE_RATINGS, _FIRST_TWO.format(t='title_ratings'))}) t")

# Check SQL: the upsert where stored titles ending in 7 keep their first-snapshot row.
RATINGS_GUARDED_VALUE_CANONICAL_SQL = (
    f"WITH a AS ({S.prepared(TITLE_RATINGS, _FIRST.format(t='title_ratings'))}), "
    f"b AS ({S.prepared(TITLE_RATINGS, _SECOND.format(t='title_ratings'))}) "
    f"SELECT {', '.join('CASE WHEN b.tconst IS NULL OR (a.tconst IS NOT NULL AND a.tconst LIKE ' + chr(39) + '%7' + chr(39) + ') THEN a.' + S.q(c) + ' ELSE b.' + S.q(c) + ' END AS ' + S.q('row_hash' if c == 'canonical' else c) for c in (*TITLE_RATINGS.columns, 'canonical'))} "
    "FROM a FULL OUTER JOIN b ON a.tconst = b.tconst")


def _report_sql(spec) -> str:
    keys = ", ".join(S.q(k) for k in spec.key)
    collapsed = ", ".join(f"{S.collapse(c)} AS {S.q(c)}" for c in spec.columns)
    return (
        f"SELECT '{spec.name}' AS table_name, r.snapshot_date, r.rows_read, r.rejected, "
        "coalesce(c.accepted_keys, 0) AS accepted_keys, coalesce(c.new, 0) AS new, "
        "coalesce(c.changed, 0) AS changed, coalesce(c.unchanged, 0) AS unchanged, "
        "coalesce(b.before_keys, 0) - coalesce(c.changed, 0) - coalesce(c.unchanged, 0) AS kept_absent "
        f"FROM (SELECT snapshot_date, count(*) AS rows_read, count(CASE WHEN NOT ({S.valid(spec)}) THEN 1 END) "
        f"AS rejected FROM (SELECT snapshot_date, {collapsed} FROM {spec.name}) x GROUP BY snapshot_date) r "
        "LEFT JOIN (SELECT snapshot_date, count(*) AS accepted_keys, count(CASE WHEN prev IS NULL THEN 1 END) AS new, "
        "count(CASE WHEN prev <> canonical THEN 1 END) AS changed, count(CASE WHEN prev = canonical THEN 1 END) "
        f"AS unchanged FROM (SELECT snapshot_date, canonical, lag(canonical) OVER (PARTITION BY {keys} "
        f"ORDER BY snapshot_date) AS prev FROM ({S.prepared(spec)}) p) q GROUP BY snapshot_date) c "
        "ON c.snapshot_date = r.snapshot_date "
        f"LEFT JOIN (SELECT d.snapshot_date, count(DISTINCT ({keys})) AS before_keys FROM "
        f"(SELECT DISTINCT snapshot_date FROM {spec.name}) d JOIN ({S.prepared(spec)}) p "
        "ON p.snapshot_date < d.snapshot_date GROUP BY d.snapshot_date) b ON b.snapshot_date = r.snapshot_date")


# Check SQL: per table and snapshot, what the merge read, refused and classed.
SYNC_CHANGE_REPORT_SQL = " UNION ALL ".join(_report_sql(s) for s in SNAPSHOT_TABLES)


def _sync_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    sync = synced(spark, folder, spec, label=f"sync_{spec.name}")
    return stored_hex(sync.read(spec), spec)


def sync_title_basics(spark: SparkSession, folder: str) -> DataFrame:
    """title_basics after applying every snapshot in date order."""
    return _sync_table(spark, folder, TITLE_BASICS)


def sync_name_basics(spark: SparkSession, folder: str) -> DataFrame:
    """name_basics after applying every snapshot in date order."""
    return _sync_table(spark, folder, NAME_BASICS)


def sync_title_crew(spark: SparkSession, folder: str) -> DataFrame:
    """title_crew after applying every snapshot in date order."""
    return _sync_table(spark, folder, TITLE_CREW)


def sync_title_episode(spark: SparkSession, folder: str) -> DataFrame:
    """title_episode after applying every snapshot in date order."""
    return _sync_table(spark, folder, TITLE_EPISODE)


def sync_title_principals(spark: SparkSession, folder: str) -> DataFrame:
    """title_principals after applying every snapshot in date order."""
    return _sync_table(spark, folder, TITLE_PRINCIPALS)


def sync_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """title_ratings after applying every snapshot in date order."""
    return _sync_table(spark, folder, TITLE_RATINGS)


def sources_in(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, folder, s.name) for s in SNAPSHOT_TABLES}


def _all_dates(sources: dict[str, DataFrame]) -> list:
    return sorted({d for df in sources.values() for d in snapshot_dates(df)})


def _stored_keys(sync: SnapshotSync) -> DataFrame:
    return reduce(DataFrame.unionByName, [stored_keys_frame(s, sync.read(s)) for s in SNAPSHOT_TABLES])


def run_build(spark: SparkSession, folder: str, label: str, later_dates: bool, layouts: bool = True,
              specs: Sequence[TableSpec] = SNAPSHOT_TABLES):
    """First load of the first snapshot (tables reset, lookups laid out, genres built),
    then, with ``later_dates``, every later snapshot in date order.  Reports go without ``layouts``;
    jobs on a few tables name them in ``specs``."""
    sources = {s.name: read_table(spark, folder, s.name) for s in specs}
    dates = _all_dates(sources)
    store = TableStore(spark, new_run_root(spark, label))
    sync = SnapshotSync(spark, store, lists=DEFAULT_LISTS)
    sync.reset(specs)
    counts = sync.apply_tables(sources, specs, dates[:1])
    if later_dates:
        counts += sync.apply_tables(sources, specs, dates[1:])
    store.write(LOAD_REPORT, sync.counts_frame(counts).coalesce(1))
    if layouts:
        write_lookup_layouts(store, sync.read(TITLE_BASICS), sync.read(NAME_BASICS))
    return sync, counts


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the six tables after the first load: table_name, row_key, row_hash."""
    sync, _ = run_build(spark, folder, "full_build", later_dates=False)
    return _stored_keys(sync)


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the six tables after the first load and every weekly run."""
    sync, _ = run_build(spark, folder, "incremental_sync", later_dates=True)
    return _stored_keys(sync)


def sync_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and snapshot: rows read, rejected, accepted keys, new, changed, unchanged, kept."""
    sync, counts = run_build(spark, folder, "sync_change_report", later_dates=True, layouts=False)
    return sync.counts_frame(counts).drop("stored_rows", "version")


def _stored_and_incoming(spark: SparkSession, folder: str, spec: TableSpec, label: str):
    source = read_table(spark, folder, spec.name)
    dates = snapshot_dates(source)
    sync = synced(spark, folder, spec, label=label, dates=dates[:1])
    incoming = prepare_snapshot(source.filter(F.col("snapshot_date") == F.lit(dates[1])), spec).rows
    return sync.read(spec), incoming


def title_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Each title of the second snapshot classed new, changed or unchanged against the first."""
    stored, incoming = _stored_and_incoming(spark, folder, TITLE_BASICS, "change_detection")
    return change_detection(incoming, stored, TITLE_BASICS.key).select("tconst", "change_class")


def ratings_guarded_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings stored after the first snapshot, upserted with the second (full outer join)."""
    stored, incoming = _stored_and_incoming(spark, folder, TITLE_RATINGS, "guarded_upsert")
    return stored_hex(guarded_upsert(stored, incoming, TITLE_RATINGS), TITLE_RATINGS)


def ratings_guarded_value(spark: SparkSession, folder: str) -> DataFrame:
    """The upsert with forged incoming hashes: stored titles ending in 7 carry the stored hash,
    so every column of theirs keeps its stored value."""
    stored, incoming = _stored_and_incoming(spark, folder, TITLE_RATINGS, "guarded_value")
    stored_hash = stored.select("tconst", F.col(HASH_COLUMN).alias("_stored"))
    forged = (incoming.join(stored_hash, "tconst", "left")
                      .withColumn(HASH_COLUMN, F.when(F.col("tconst").endswith("7") & F.col("_stored").isNotNull(),
                                                     F.col("_stored")).otherwise(F.col(HASH_COLUMN)))
                      .drop("_stored"))
    return stored_hex(guarded_upsert(stored, forged, TITLE_RATINGS), TITLE_RATINGS)


def rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, snapshot, column and violation, the rows every sync refused (copies included),
    read back from the rejects the syncs wrote."""
    sync, counts = run_build(spark, folder, "rejects_summary", later_dates=True, layouts=False)
    refused = [s for s in SNAPSHOT_TABLES if any(c.table_name == s.name and c.rejected for c in counts)]
    if not refused:
        return spark.createDataFrame([], "table_name string, snapshot_date date, column_name string, violation string, rows long")
    rows = reduce(DataFrame.unionByName, [
        sync.rejects(s, counts).select(F.lit(s.name).alias("table_name"), "snapshot_date", "column_name",
                                       "violation") for s in refused])
    return rows.groupBy("table_name", "snapshot_date", "column_name", "violation").agg(
        F.count(F.lit(1)).alias("rows"))


def _rejects_sql(spec) -> str:
    collapsed = ", ".join(f"{S.collapse(c)} AS {S.q(c)}" for c in spec.columns)
    checks = ([(k, "null_key", f"{S.q(k)} IS NULL") for k in spec.key]
              + [(c, "too_long", f"length({S.q(c)}) > {n}") for c, n in spec.widths.items()]
              + [(c, "too_long", f"strlen({S.q(c)}) > {n}") for c, n in spec.byte_widths.items()])
    return " UNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, snapshot_date, '{c}' AS column_name, '{v}' AS violation, "
        f"count(*) AS rows FROM (SELECT snapshot_date, {collapsed} FROM {spec.name}) x WHERE {cond} "
        f"GROUP BY snapshot_date" for c, v, cond in checks)


# Check SQL: refused rows per table, snapshot, column and violation (copies included).
REJECTS_SUMMARY_SQL = " UNION ALL ".join(_rejects_sql(s) for s in SNAPSHOT_TABLES)
