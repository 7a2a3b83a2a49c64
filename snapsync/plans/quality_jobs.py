"""Data-quality jobs over all six snapshot tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import constraint_violations
from ..operators.quality import duplicate_keys, exact_duplicates, late_rows
from ..presets import SNAPSHOT_TABLES
from ..sources.catalog import LINE_NO, SNAPSHOT_DATE, distinct_rows, read_table
from . import sqltext as S


def _key_sql(spec) -> str:
    return f"concat_ws(chr(31), {', '.join(S.q(k) for k in spec.key)})"


def _distinct(spec) -> str:
    return f"(SELECT DISTINCT * FROM {spec.name})"


# Check SQL: keys on two or more distinct lines of one snapshot.
REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, snapshot_date, {_key_sql(s)} AS row_key, count(*) AS lines, "
    f"count(DISTINCT concat_ws(chr(31), {', '.join(f'coalesce({S.collapse(c)}, {chr(39)}{chr(39)})' for c in s.columns)})) AS versions, "
    f"max(line_no) AS last_line_no FROM {_distinct(s)} d "
    f"WHERE {' AND '.join(f'NOT {S.is_missing(k)}' for k in s.key)} "
    f"GROUP BY snapshot_date, {', '.join(S.q(k) for k in s.key)} HAVING count(*) >= 2"
    for s in SNAPSHOT_TABLES)

# Check SQL: groups of rows equal in every data column within one snapshot.
EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, snapshot_date, {_key_sql(s)} AS row_key, min(line_no) AS first_line_no, "
    f"count(*) AS copies, count(DISTINCT line_no) AS distinct_lines FROM {s.name} "
    f"GROUP BY snapshot_date, {', '.join(S.q(c) for c in s.columns)} HAVING count(*) > 1"
    for s in SNAPSHOT_TABLES)

# Check SQL: every cell breaking a key or width constraint.
CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"SELECT DISTINCT '{s.name}' AS table_name, snapshot_date, line_no, '{k}' AS column_name, 'null_key' AS violation "
     f"FROM {s.name} WHERE {S.is_missing(k)}" for s in SNAPSHOT_TABLES for k in s.key]
    + [f"SELECT DISTINCT '{s.name}', snapshot_date, line_no, '{c}', 'too_long' FROM {s.name} WHERE length({S.q(c)}) > {n}"
       for s in SNAPSHOT_TABLES for c, n in s.widths.items()]
    + [f"SELECT DISTINCT '{s.name}', snapshot_date, line_no, '{c}', 'too_long' FROM {s.name} WHERE strlen({S.q(c)}) > {n}"
       for s in SNAPSHOT_TABLES for c, n in s.byte_widths.items()])

# Check SQL: per snapshot, rows landed after a later snapshot began to arrive.
LATE_FILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, r.snapshot_date, count(*) AS late_rows, max(r.landed_at) AS last_landed_at "
    f"FROM {_distinct(s)} r WHERE r.landed_at > (SELECT min(l.landed_at) FROM {s.name} l "
    f"WHERE l.snapshot_date > r.snapshot_date) GROUP BY r.snapshot_date"
    for s in SNAPSHOT_TABLES)


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on several lines of one snapshot, per table, with their distinct versions."""
    return _union(duplicate_keys(distinct_rows(read_table(spark, folder, s.name)), s) for s in SNAPSHOT_TABLES)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating another row of the same snapshot value for value, per table."""
    return _union(exact_duplicates(read_table(spark, folder, s.name), s) for s in SNAPSHOT_TABLES)


def snapshot_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell breaking a key or width constraint, per table, snapshot and line."""
    frames = []
    for s in SNAPSHOT_TABLES:
        # Copies are removed among the few violations, not among all rows.
        v = constraint_violations(read_table(spark, folder, s.name), s, [SNAPSHOT_DATE, LINE_NO]).distinct()
        frames.append(v.select(F.lit(s.name).alias("table_name"), SNAPSHOT_DATE, LINE_NO, "column_name",
                               "violation"))
    return _union(frames)


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and snapshot, rows that landed after a newer snapshot began to arrive."""
    return _union(late_rows(distinct_rows(read_table(spark, folder, s.name)), s.name) for s in SNAPSHOT_TABLES)
