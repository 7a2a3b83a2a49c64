"""Reading the snapshot tables of a catalogue folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..presets import SNAPSHOT_TABLES
from ..spec import TableSpec

# Columns every snapshot row carries besides its data columns.
SNAPSHOT_DATE, LINE_NO, LANDED_AT = "snapshot_date", "line_no", "landed_at"


def landed_schema(spec: TableSpec) -> T.StructType:
    """The declared columns as strings, and what every snapshot row carries besides."""
    return T.StructType(spec.source_schema().fields + [
        T.StructField(SNAPSHOT_DATE, T.DateType()), T.StructField(LINE_NO, T.LongType()),
        T.StructField(LANDED_AT, T.TimestampNTZType())])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; snapshot tables are read with their declared columns."""
    declared = {s.name: landed_schema(s) for s in SNAPSHOT_TABLES}
    reader = spark.read.schema(declared[name]) if name in declared else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies: rows equal in snapshot and line number are the same line."""
    return df.dropDuplicates([SNAPSHOT_DATE, LINE_NO])


def snapshot(df: DataFrame, date) -> DataFrame:
    """Rows of one snapshot (the filter reaches the Parquet scan)."""
    return df.filter(F.col(SNAPSHOT_DATE) == F.lit(date))
