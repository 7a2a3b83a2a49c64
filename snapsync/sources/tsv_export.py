"""Headerless hashed TSV: the bulk-load format for other stores, and reading it back.

A line is the row hash as 16 lower-case hex digits, then the declared
columns, joined by single tabs; null is written as nothing; there are no
quotes, escapes or header, and lines end with a line feed.  Because nothing
is escaped, a value holding a tab, carriage return or line feed cannot be
written: the write job fails on the first such value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import hash_hex
from ..spec import HASH_COLUMN, TableSpec

HEX_COLUMN = "row_hash_hex"


def export_lines(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One ``line`` per row; a value with a tab or line break raises an error when evaluated."""
    bad = F.lit(False)
    for c in spec.columns:
        bad = bad | F.coalesce(F.col(c).rlike("[\t\r\n]"), F.lit(False))
    line = F.concat_ws("\t", hash_hex(F.col(HASH_COLUMN)), *[F.coalesce(F.col(c), F.lit("")) for c in spec.columns])
    msg = F.lit(f"{spec.name}: a value holds a tab or line break and cannot be exported")
    return rows.select(F.when(bad, F.raise_error(msg)).otherwise(line).alias("line"))


def write_hashed_tsv(rows: DataFrame, spec: TableSpec, path: str) -> None:
    """Write a folder of headerless tab-separated files (LF line ends)."""
    export_lines(rows, spec).write.option("lineSep", "\n").mode("errorifexists").text(path)


def read_hashed_tsv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the format back by position; empty fields become null; the hash becomes 8 bytes."""
    fields = F.split(F.col("value"), "\t", -1)
    names = [HEX_COLUMN, *columns]
    cells = [F.get(fields, i) for i in range(len(names))]
    parsed = spark.read.option("lineSep", "\n").text(path).select(
        *[F.when(c != F.lit(""), c).alias(n) for c, n in zip(cells, names)])
    return parsed.select(*columns, F.unhex(HEX_COLUMN).alias(HASH_COLUMN))
