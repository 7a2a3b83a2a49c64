"""Jobs over landed raw files: routing, parsing, quarantine, counts and builds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import row_hash
from ..operators.clean import constraint_violations
from ..operators.merge import change_class, last_row_wins
from ..operators.quality import row_key
from ..presets import DEFAULT_LISTS, NAME_BASICS, SNAPSHOT_TABLES, TITLE_BASICS, TITLE_PRINCIPALS
from ..session import new_run_root
from ..sources import landing as L
from ..sources.catalog import read_table
from ..sources.layout import write_lookup_layouts
from ..sources.store import TableStore
from ..spec import TableSpec
from . import sqltext as S
from .prepare import VIOLATIONS, clean_snapshot, flag_violations
from .sync import LOAD_REPORT, SnapshotSync, snapshot_dates, stored_keys_frame

LANDING_TABLE = "landing_lines"
ORDER = (L.FILE, L.LINE_NO)


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


_STRIP = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

# Check SQL: each landed file with its dataset, table, snapshot and arrival time.
DATASET_ROUTING_SQL = (
    "SELECT file_path, dataset, CASE dataset "
    + " ".join(f"WHEN '{s.dataset}' THEN '{s.name}'" for s in SNAPSHOT_TABLES)
    + " END AS table_name, TRY_CAST(nullif(regexp_extract(file_path, 'snapshot=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') "
    "AS DATE) AS snapshot_date, landed_at FROM (SELECT file_path, "
    "regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '[.]tsv([.]gz)?$', '') AS dataset, "
    "max(landed_at) AS landed_at FROM landing_lines GROUP BY file_path) f")

_FILES = (
    "WITH r AS (" + DATASET_ROUTING_SQL + "), "
    "decl AS (" + " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, {_list(s.columns)} AS cols, {_list(s.key)} AS keys"
        for s in SNAPSHOT_TABLES) + "), "
    "h AS (SELECT file_path, " + _STRIP + " AS hl FROM landing_lines WHERE line_no = 1), "
    "files AS (SELECT r.file_path, r.table_name, r.snapshot_date, h.hl, string_split(h.hl, chr(9)) AS header, "
    "decl.cols, decl.keys FROM r JOIN decl ON decl.table_name = r.table_name LEFT JOIN h ON h.file_path = r.file_path), "
    "keyed AS (SELECT * FROM files WHERE len(list_filter(keys, lambda k: NOT list_contains(header, k))) = 0), "
    "lines AS (SELECT l.file_path, l.line_no, l.line, " + _STRIP.replace("line", "l.line") + " AS t "
    "FROM landing_lines l WHERE l.line_no > 1) ")

# Check SQL: per routed file, missing, extra and reordered columns and a missing key.
HEADER_ALIGNMENT_SQL = (
    _FILES + "SELECT file_path, table_name, "
    "list_filter(cols, lambda c: NOT list_contains(header, c)) AS missing_columns, "
    "list_filter(header, lambda x: NOT list_contains(cols, x)) AS extra_columns, "
    "list_distinct_ordered IS DISTINCT FROM list_filter(cols, lambda c: list_contains(header, c)) AS reordered, "
    "len(list_filter(keys, lambda k: NOT list_contains(header, k))) > 0 AS key_missing "
    "FROM (SELECT *, list_filter(header, lambda x: list_contains(cols, x)) AS list_distinct_ordered FROM files) f")

_ACCEPTED = (
    _FILES + ", parsed AS (SELECT lines.file_path, lines.line_no, keyed.table_name, keyed.cols, keyed.header, "
    "string_split(lines.t, chr(9)) AS parts, lines.t, keyed.hl FROM lines JOIN keyed ON keyed.file_path = lines.file_path) ")

# Check SQL: accepted lines with the declared fields bound by header name.
TSV_PARSE_SQL = (
    _ACCEPTED + "SELECT file_path, line_no, table_name, "
    "list_transform(cols, lambda c: CASE WHEN list_position(header, c) > 0 THEN parts[list_position(header, c)] END) "
    "AS fields FROM parsed WHERE t <> '' AND t <> hl AND len(parts) <= len(header)")

# Check SQL: refused lines (too many fields) and refused files (unknown dataset, missing key).
BAD_LINE_REJECTS_SQL = (
    _ACCEPTED + "SELECT file_path, line_no, 'too_many_fields' AS reason, l.line FROM parsed "
    "JOIN landing_lines l USING (file_path, line_no) WHERE t <> '' AND t <> hl AND len(parts) > len(header) "
    "UNION ALL SELECT r.file_path, 1, 'unknown_dataset', l.line FROM r JOIN landing_lines l "
    "ON l.file_path = r.file_path AND l.line_no = 1 WHERE r.table_name IS NULL "
    "UNION ALL SELECT f.file_path, 1, 'missing_key', l.line FROM files f JOIN landing_lines l "
    "ON l.file_path = f.file_path AND l.line_no = 1 "
    "WHERE len(list_filter(keys, lambda k: NOT list_contains(header, k))) > 0")

# Check SQL: per file, data lines read, skipped, rejected and accepted.
LANDING_LOAD_COUNTS_SQL = (
    _ACCEPTED + ", st AS (SELECT file_path, line_no, CASE WHEN t = '' OR t = hl THEN 'skipped' "
    "WHEN len(parts) > len(header) THEN 'rejected' ELSE 'accepted' END AS status FROM parsed) "
    "SELECT r.file_path, r.table_name, count(l.line_no) AS data_lines, "
    "count(CASE WHEN st.status = 'skipped' THEN 1 END) AS skipped, "
    "count(CASE WHEN l.line_no IS NOT NULL AND (st.status = 'rejected' OR st.status IS NULL) THEN 1 END) AS rejected, "
    "count(CASE WHEN st.status = 'accepted' THEN 1 END) AS accepted "
    "FROM r LEFT JOIN lines l ON l.file_path = r.file_path "
    "LEFT JOIN st ON st.file_path = l.file_path AND st.line_no = l.line_no GROUP BY r.file_path, r.table_name")

# Check SQL: rows 101 to 150 of the parsed title_principals rows of 2026-11-08, in file order.
PRINCIPALS_ROW_SLICE_SQL = (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY file_path, line_no) AS rank, file_path, line_no, fields "
    "FROM (" + TSV_PARSE_SQL + ") p WHERE file_path LIKE '%snapshot=2026-11-08%' "
    "AND regexp_extract(file_path, '([^/]*)$', 1) IN ('title.principals.tsv', 'title.principals.tsv.gz')) s "
    "WHERE rank BETWEEN 101 AND 150")

# Check SQL: parsed landing rows breaking a key or width constraint.
LANDING_CONSTRAINT_VIOLATIONS_SQL = (
    "WITH p AS (" + TSV_PARSE_SQL + ") " + " UNION ALL ".join(
        [f"SELECT file_path, line_no, table_name, '{k}' AS column_name, 'null_key' AS violation FROM p "
         f"WHERE table_name = '{s.name}' AND (fields[{s.columns.index(k) + 1}] IS NULL OR "
         f"fields[{s.columns.index(k) + 1}] IN ('', '\\N'))" for s in SNAPSHOT_TABLES for k in s.key]
        + [f"SELECT file_path, line_no, table_name, '{c}', 'too_long' FROM p WHERE table_name = '{s.name}' "
           f"AND length(fields[{s.columns.index(c) + 1}]) > {n}" for s in SNAPSHOT_TABLES for c, n in s.widths.items()]
        + [f"SELECT file_path, line_no, table_name, '{c}', 'too_long' FROM p WHERE table_name = '{s.name}' "
           f"AND strlen(fields[{s.columns.index(c) + 1}]) > {n}" for s in SNAPSHOT_TABLES
           for c, n in s.byte_widths.items()]))


class MissingKeyError(ValueError):
    """Raised in strict mode when a routed file's header lacks a key column."""


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_TABLE)


def dataset_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file with its dataset, target table (null if unknown), snapshot and arrival."""
    return L.route_files(landed_lines(spark, folder), SNAPSHOT_TABLES)


def header_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each routed file's header against its table's declared columns."""
    return L.header_alignment(landed_lines(spark, folder), SNAPSHOT_TABLES)


def tsv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted landed lines with their declared fields bound by header name."""
    return L.parse_lines(landed_lines(spark, folder), SNAPSHOT_TABLES).select(L.FILE, L.LINE_NO, "table_name", "fields")


QUARANTINE = "quarantine"


def bad_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Refused lines and files with their reason, written to a quarantine folder and read back."""
    store = TableStore(spark, new_run_root(spark, "bad_line_rejects"))
    store.write(QUARANTINE, L.refused_lines(landed_lines(spark, folder), SNAPSHOT_TABLES))
    return store.read(QUARANTINE)


def landing_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: data lines, skipped, rejected and accepted."""
    return L.load_counts(landed_lines(spark, folder), SNAPSHOT_TABLES)


def principals_row_slice(spark: SparkSession, folder: str, snapshot: str = "2026-11-08",
                         start: int = 100, nrows: int = 50) -> DataFrame:
    """A preview window of parsed title_principals rows of one snapshot, in file order."""
    lines = landed_lines(spark, folder).filter(F.col(L.FILE).contains(f"snapshot={snapshot}"))
    parsed = L.parse_lines(lines, SNAPSHOT_TABLES).filter(
        L.dataset_of(F.col(L.FILE)) == F.lit(TITLE_PRINCIPALS.dataset))
    return L.row_slice(parsed, start, nrows).select("rank", L.FILE, L.LINE_NO, "fields")


def landing_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed landing rows breaking a key or width constraint, with file and line."""
    parsed = L.parse_lines(landed_lines(spark, folder), SNAPSHOT_TABLES)
    frames = []
    for spec in SNAPSHOT_TABLES:
        rows = L.fields_as_columns(parsed, spec, keep=[L.FILE, L.LINE_NO])
        frames.append(constraint_violations(rows, spec, [L.FILE, L.LINE_NO])
                      .select(L.FILE, L.LINE_NO, F.lit(spec.name).alias("table_name"), "column_name", "violation"))
    return reduce(DataFrame.unionByName, frames)


PARSED = "_parsed_lines"
FILE_COUNTS = "_file_counts"


def build_from_lines(spark: SparkSession, lines: DataFrame, store: TableStore, strict: bool = False,
                     first_only: bool = False):
    """Route, parse and validate landed lines, then apply their snapshots in date order.

    Lines are classified once and written partitioned by table and snapshot,
    so each table's step reads only its own partition.  Refused lines and
    files, those without a snapshot date included, go to the quarantine folder; in strict mode a routed file without
    its key column fails the run before any table is written.
    """
    specs = SNAPSHOT_TABLES
    store.write(PARSED, L.classify_lines(lines, specs, dated=True).drop(L.LANDED),
                partition_by=["table_name", "snapshot_date"])
    classified = spark.read.parquet(store.version_path(PARSED, store.current_version(PARSED)))
    if strict:
        bad = classified.filter(F.col("reason") == L.MISSING_KEY).select(L.FILE).limit(1).collect()
        if bad:
            raise MissingKeyError(f"{bad[0][0]}: header lacks a key column")
    store.write(QUARANTINE, classified.filter(F.col("reason").isNotNull()).select(L.FILE, L.LINE_NO, "reason", L.LINE))
    store.write(FILE_COUNTS, L.counts_of_classified(classified))
    parsed = classified.filter(F.col("status") == "accepted")
    sources = {s.name: L.fields_as_columns(parsed, s, keep=[L.FILE, L.LINE_NO, "snapshot_date"]) for s in specs}
    dates = snapshot_dates(parsed)
    sync = SnapshotSync(spark, store, lists=DEFAULT_LISTS, order=ORDER)
    sync.reset(specs)
    counts = sync.apply_tables(sources, specs, dates[:1] if first_only else dates)
    store.write(LOAD_REPORT, sync.counts_frame(counts).coalesce(1))
    write_lookup_layouts(store, sync.read(TITLE_BASICS), sync.read(NAME_BASICS))
    return sync, counts


def _stored_keys(sync: SnapshotSync) -> DataFrame:
    return reduce(DataFrame.unionByName, [stored_keys_frame(s, sync.read(s)) for s in SNAPSHOT_TABLES])


def landing_full_build(spark: SparkSession, folder: str, snapshot: str = "2026-11-01") -> DataFrame:
    """All tables built from the landed files of the first snapshot."""
    lines = landed_lines(spark, folder).filter(F.col(L.FILE).contains(f"snapshot={snapshot}"))
    store = TableStore(spark, new_run_root(spark, "landing_full_build"))
    sync, _ = build_from_lines(spark, lines, store, first_only=True)
    return _stored_keys(sync)


def landing_incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """All tables after applying every landed snapshot in date order."""
    store = TableStore(spark, new_run_root(spark, "landing_incremental_sync"))
    sync, _ = build_from_lines(spark, landed_lines(spark, folder), store)
    return _stored_keys(sync)


def _landed_rows(spec) -> str:
    cols = ", ".join(f"fields[{i + 1}] AS {S.q(c)}" for i, c in enumerate(spec.columns))
    return (f"SELECT TRY_CAST(nullif(regexp_extract(file_path, 'snapshot=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') "
            f"AS DATE) AS snapshot_date, file_path, line_no, {cols} FROM ({TSV_PARSE_SQL}) t "
            f"WHERE table_name = '{spec.name}'")


def _landed_keys_sql(where: str) -> str:
    parts = []
    for spec in SNAPSHOT_TABLES:
        keys = ", ".join(S.q(k) for k in spec.key)
        prep = S.prepared(spec, f"snapshot_date IS NOT NULL AND {where}", "file_path DESC, line_no DESC",
                          source=_landed_rows(spec), order_columns="file_path, line_no")
        parts.append(f"SELECT '{spec.name}' AS table_name, concat_ws(chr(31), {keys}) AS row_key, canonical AS row_hash "
                     f"FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY snapshot_date DESC) AS rn2 "
                     f"FROM ({prep}) p) s WHERE rn2 = 1")
    return " UNION ALL ".join(parts)


# Check SQL: stored keys after the first landed snapshot, canonical text in place of row_hash.
LANDED_FIRST_LOAD_CANONICAL_SQL = _landed_keys_sql("file_path LIKE '%snapshot=2026-11-01%'")

# Check SQL: stored keys after every landed snapshot, canonical text in place of row_hash.
LANDED_ALL_SNAPSHOTS_CANONICAL_SQL = _landed_keys_sql("TRUE")


# -- what became of every line ----------------------------------------------------------------

def line_outcomes(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Per accepted line of one table: file_path, line_no, row_key and outcome.

    The last valid line of each snapshot and key is compared with that key's last one in an earlier
    snapshot, which is what the table holds by then.  Those lines are found by an aggregation and joined
    back by file and line, so a key on many lines does not gather them in one task.
    """
    rows = L.fields_as_columns(classified, spec, keep=[*ORDER, "snapshot_date"])
    flagged = (flag_violations(clean_snapshot(rows, spec, ORDER, keep=["snapshot_date"]), spec)
               .withColumn("_valid", F.size(VIOLATIONS) == 0))
    last = (last_row_wins(flagged.filter("_valid"), ("snapshot_date", *spec.key), ORDER, ("snapshot_date", *spec.columns))
            .withColumn("_hash", row_hash(spec.columns)))
    stored = F.lag("_hash").over(Window.partitionBy(*spec.key).orderBy("snapshot_date"))
    applied = last.select(*ORDER, change_class(F.col("_hash"), stored).alias("_class"))
    outcome = F.when(~F.col("_valid"), F.lit("rejected")).otherwise(F.coalesce("_class", F.lit("superseded")))
    return (flagged.select(*ORDER, "_valid", F.when(F.col("_valid"), row_key(spec)).alias("row_key"))
                   .join(applied, list(ORDER), "left")
                   .select(*ORDER, F.lit(spec.name).alias("table_name"), "row_key", outcome.alias("outcome")))


def landing_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed data line with what the load did with it: refused, skipped, rejected, superseded, new,
    changed or unchanged."""
    store = TableStore(spark, new_run_root(spark, "landing_line_audit"))
    store.write(PARSED, L.classify_lines(landed_lines(spark, folder), SNAPSHOT_TABLES, dated=True).drop(L.LANDED, L.LINE),
                partition_by=["table_name", "status"])
    classified = store.read(PARSED)
    accepted = classified.filter(F.col("status") == "accepted")
    unread = (classified.filter(F.col("status").isin("refused_file", "rejected", "skipped") & (F.col(L.LINE_NO) > 1))
                        .select(*ORDER, "table_name", F.lit(None).cast("string").alias("row_key"),
                                F.when(F.col("status") == "skipped", F.lit("skipped")).otherwise(F.lit("refused")).alias("outcome")))
    return reduce(DataFrame.unionByName, [unread, *(line_outcomes(accepted, s) for s in SNAPSHOT_TABLES)]).select(
        *ORDER, "table_name", "row_key", "outcome")


def _outcomes_sql(spec: TableSpec) -> str:
    keys = ", ".join(S.q(k) for k in spec.key)
    cols = ", ".join(f"{S.collapse(c)} AS {S.q(c)}" for c in spec.columns)
    return (
        f"SELECT file_path, line_no, '{spec.name}' AS table_name, CASE WHEN ok THEN concat_ws(chr(31), {keys}) END AS row_key, "
        "CASE WHEN NOT ok THEN 'rejected' WHEN later > 0 THEN 'superseded' WHEN old IS NULL THEN 'new' "
        "WHEN old <> canonical THEN 'changed' ELSE 'unchanged' END AS outcome FROM (SELECT *, max(CASE WHEN ok AND later = 0 "
        f"THEN (snapshot_date, canonical) END) OVER (PARTITION BY ok, {keys} ORDER BY snapshot_date "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)[2] AS old FROM (SELECT *, count(*) OVER "
        f"(PARTITION BY snapshot_date, ok, {keys} ORDER BY file_path, line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) "
        f"AS later FROM (SELECT *, {S.valid(spec)} AS ok, {S.canonical(spec.columns)} AS canonical FROM ("
        f"SELECT snapshot_date, file_path, line_no, {cols} FROM ({_landed_rows(spec)}) r WHERE snapshot_date IS NOT NULL) c) v) w) x")


# Check SQL: what the load did with every landed data line.
LANDING_LINE_AUDIT_SQL = (
    "WITH done AS (" + " UNION ALL ".join(_outcomes_sql(s) for s in SNAPSHOT_TABLES) + "), routed AS ("
    + DATASET_ROUTING_SQL + "), refused AS (" + BAD_LINE_REJECTS_SQL + ") "
    "SELECT l.file_path, l.line_no, r.table_name, d.row_key, coalesce(d.outcome, CASE WHEN r.snapshot_date IS NULL "
    "OR EXISTS (SELECT 1 FROM refused b WHERE b.file_path = l.file_path AND b.line_no IN (1, l.line_no)) "
    "THEN 'refused' ELSE 'skipped' END) AS outcome FROM landing_lines l JOIN routed r ON r.file_path = l.file_path "
    "LEFT JOIN done d ON d.file_path = l.file_path AND d.line_no = l.line_no WHERE l.line_no > 1")
