"""Landed snapshot files: reading raw lines, routing files to tables, parsing TSV.

All logic works on a *lines frame* with columns ``file_path``, ``line_no``
(1-based; line 1 is the header), ``line`` and ``landed_at``.  Such a frame
comes either from a table of landed lines or from ``read_landed_files``, which
reads plain or gzipped files with Spark's text source.

Parsing follows the snapshot file format: tab-separated, no quoting or
escapes (quotes and backslashes are data), a header naming the columns,
fields bound by header name, and a trailing carriage return removed.  A line
is skipped when blank or equal to the header, refused when it has more
fields than the header, and otherwise accepted with missing trailing fields
as null.  Each data line joins its file's header.  The headers (one row per
file) are written first, so the planner knows their size and broadcasts them:
lines stay in the task that read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written
from ..spec import TableSpec

FILE, LINE_NO, LINE, LANDED = "file_path", "line_no", "line", "landed_at"

UNKNOWN_DATASET, MISSING_KEY, TOO_MANY_FIELDS = "unknown_dataset", "missing_key", "too_many_fields"
MISSING_DATE = "missing_snapshot_date"


# -- reading files ----------------------------------------------------------------------------

def read_landed_files(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """A lines frame from plain or gzipped text files (``.gz`` is decompressed by the codec).

    Every file is read once.  Line numbers are exact and computed without gathering a file into one task: see
    ``number_lines``.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    raw = reader.text(paths if isinstance(paths, str) else list(paths))
    return number_lines(with_file_metadata(raw))


def with_file_metadata(raw: DataFrame) -> DataFrame:
    """Text rows with their file, split start and modification time (works on streams too)."""
    return raw.select(F.col("_metadata.file_path").alias(FILE),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.col("_metadata.file_modification_time").alias(LANDED),
                      F.col("value").alias(LINE))


def number_lines(meta: DataFrame) -> DataFrame:
    """Exact 1-based line numbers for text rows read in file order.

    The lines are written once, each with its split and place among the rows of its task.  A line's number
    is its place in its split plus the lines in earlier splits of the file.  Those sums come from two narrow
    columns of what was written, a row per split, and are joined without moving lines.
    """
    tagged = written(meta.withColumn("_row", F.monotonically_increasing_id()), "landed-lines")
    splits = tagged.groupBy(FILE, "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(FILE).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(splits.select(FILE, "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")),
                      "landed-splits")
    return (tagged.join(offsets, [FILE, "_block"])
                  .select(FILE, (F.col("_off") + F.col("_row") - F.col("_first") + 1).alias(LINE_NO), LINE, LANDED))


# -- routing ----------------------------------------------------------------------------------

def _lit_map(pairs: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def dataset_of(path: Column) -> Column:
    """The file name after the last slash, less ``.tsv.gz`` or ``.tsv``."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.tsv(\.gz)?$", "")


def snapshot_of(path: Column) -> Column:
    """The date written as ``snapshot=YYYY-MM-DD`` in the path (null when absent)."""
    text = F.regexp_extract(path, r"snapshot=(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.when(text != F.lit(""), text))


def route_files(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """One row per file: file_path, dataset, table_name (null when unknown), snapshot_date, landed_at."""
    tables = _lit_map({s.dataset: s.name for s in specs})
    files = lines.groupBy(FILE).agg(F.max(LANDED).alias(LANDED))
    ds = dataset_of(F.col(FILE))
    return files.select(FILE, ds.alias("dataset"), F.element_at(tables, ds).alias("table_name"),
                        snapshot_of(F.col(FILE)).alias("snapshot_date"), LANDED)


def strip_cr(c: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def declared_columns(specs: Sequence[TableSpec]) -> Column:
    """Map from table name to its declared columns."""
    return F.create_map(*[x for s in specs for x in (F.lit(s.name), F.array(*[F.lit(c) for c in s.columns]))])


def key_columns(specs: Sequence[TableSpec]) -> Column:
    return F.create_map(*[x for s in specs for x in (F.lit(s.name), F.array(*[F.lit(c) for c in s.key]))])


def file_headers(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Routed files with their header fields and alignment against the declared columns."""
    routed = route_files(lines, specs)
    header = (lines.filter(F.col(LINE_NO) == 1)
                   .select(FILE, strip_cr(F.col(LINE)).alias("_header_line"), F.col(LINE).alias("_raw_header")))
    h = F.split(F.col("_header_line"), "\t", -1)
    declared = F.element_at(declared_columns(specs), F.col("table_name"))
    keys = F.element_at(key_columns(specs), F.col("table_name"))
    joined = routed.join(header, FILE, "left").withColumn("header", h).withColumn("_declared", declared)
    present_in_header = F.filter("_declared", lambda c: F.array_contains(F.col("header"), c))
    declared_in_header_order = F.filter("header", lambda x: F.array_contains(F.col("_declared"), x))
    return joined.select(
        "*",
        F.filter("_declared", lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_columns"),
        F.filter("header", lambda x: ~F.array_contains(F.col("_declared"), x)).alias("extra_columns"),
        (F.array_distinct(declared_in_header_order) != present_in_header).alias("reordered"),
        # A file without a header line counts as missing its key.
        F.coalesce(F.exists(keys, lambda k: ~F.array_contains(F.col("header"), k)),
                   F.col("table_name").isNotNull()).alias("key_missing"))


def header_alignment(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Per routed file: missing, extra and reordered columns and a missing key."""
    return (file_headers(lines, specs).filter(F.col("table_name").isNotNull())
            .select(FILE, "table_name", "missing_columns", "extra_columns", "reordered", "key_missing"))


# -- parsing ----------------------------------------------------------------------------------

def classify_lines(lines: DataFrame, specs: Sequence[TableSpec], dated: bool = False) -> DataFrame:
    """Every line with its file's routing and a status.

    status: header, refused_file (unknown dataset or missing key; with
    ``dated``, also no snapshot date in the path; reason set on line 1 only), skipped (blank or repeated header), rejected (too many
    fields) or accepted; accepted lines carry ``fields`` bound to the
    declared columns in declared order.
    """
    files = written(file_headers(lines, specs).select(
        FILE, "table_name", "snapshot_date", "header", "_header_line", "_declared", "key_missing"), "file-headers")
    text = strip_cr(F.col(LINE))
    parts = F.split(text, "\t", -1)
    undated = F.lit(dated) & F.col("snapshot_date").isNull()
    refused = F.col("table_name").isNull() | F.col("key_missing") | undated
    status = (F.when(F.col(LINE_NO) == 1, F.lit("header"))
               .when(refused, F.lit("refused_file"))
               .when((text == F.lit("")) | (text == F.col("_header_line")), F.lit("skipped"))
               .when(F.size(parts) > F.size("header"), F.lit("rejected"))
               .otherwise(F.lit("accepted")))
    def pos(c: Column) -> Column:
        return F.array_position(F.col("header"), c).cast("int")

    fields = F.transform("_declared", lambda c: F.when(pos(c) > 0, F.get(parts, pos(c) - 1)))
    reason = (F.when(F.col("table_name").isNull() & (F.col(LINE_NO) == 1), F.lit(UNKNOWN_DATASET))
               .when(F.col("key_missing") & (F.col(LINE_NO) == 1), F.lit(MISSING_KEY))
               .when(undated & (F.col(LINE_NO) == 1), F.lit(MISSING_DATE))
               .when(F.col("status") == "rejected", F.lit(TOO_MANY_FIELDS)))
    out = (lines.join(files, FILE, "left")
                .withColumn("status", status)
                .withColumn("fields", F.when(F.col("status") == "accepted", fields))
                .withColumn("reason", reason))
    return out.select(FILE, LINE_NO, LINE, LANDED, "table_name", "snapshot_date", "status", "reason", "fields")


def parse_lines(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Accepted lines: file_path, line_no, table_name, fields (declared order), snapshot_date, landed_at."""
    return (classify_lines(lines, specs).filter(F.col("status") == "accepted")
            .select(FILE, LINE_NO, "table_name", "fields", "snapshot_date", LANDED))


def refused_lines(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Refused lines and files: file_path, line_no, reason, line (as stored)."""
    return (classify_lines(lines, specs).filter(F.col("reason").isNotNull())
            .select(FILE, LINE_NO, "reason", LINE))


def load_counts(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Per file: data lines read, skipped, rejected and accepted (each line counted once)."""
    return counts_of_classified(classify_lines(lines, specs))


def counts_of_classified(c: DataFrame) -> DataFrame:
    """``load_counts`` over lines already classified by ``classify_lines``."""
    data = F.col(LINE_NO) > 1

    def n(cond: Column) -> Column:
        return F.count(F.when(data & cond, 1))

    return (c.groupBy(FILE, "table_name")
             .agg(n(F.lit(True)).alias("data_lines"), n(F.col("status") == "skipped").alias("skipped"),
                  n(F.col("status").isin("rejected", "refused_file")).alias("rejected"),
                  n(F.col("status") == "accepted").alias("accepted")))


def fields_as_columns(parsed: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted rows of one table with ``fields`` spread into the declared columns."""
    return (parsed.filter(F.col("table_name") == F.lit(spec.name))
                  .select(*[F.col("fields")[i].alias(c) for i, c in enumerate(spec.columns)], *keep))


def row_slice(parsed: DataFrame, start: int, nrows: int, order: Sequence[str] = (FILE, LINE_NO)) -> DataFrame:
    """Rows ``start + 1`` to ``start + nrows`` in ``order``, with their 1-based rank.

    A top-k: each partition keeps at most ``start + nrows`` rows before the merge.
    """
    window = parsed.orderBy(*order).offset(start).limit(nrows)
    w = Window.orderBy(*order)
    return window.withColumn("rank", (F.row_number().over(w) + F.lit(start)).cast("long"))
