"""A versioned Parquet table store.

Each table lives under ``<root>/<table>/`` as numbered versions
``v000001``, ``v000002`` ...  Spark's file committer writes ``_SUCCESS`` only
when a write job commits, so readers take the highest version that has it:
a version becomes visible whole or not at all, a failed write leaves the
previous one readable, and a table being read is never overwritten in place.
One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import fs

_VERSION = re.compile(r"^v(\d{6})$")
_ATTEMPT = re.compile(r"^(?:_BASE-)?v(\d{6})$")
BATCH = "_batch"


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in fs.list_names(self.spark, self.table_path(table)):
            m = _VERSION.match(name)
            if m and fs.exists(self.spark, f"{self.table_path(table)}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self, table: str) -> int:
        v = self.versions(table)
        return v[-1] if v else 0

    def next_version(self, table: str) -> int:
        """The number of the version to write next; a failed write's number is not used again."""
        return max(self.current_version(table), self._last_attempt(table)) + 1

    def version_path(self, table: str, version: int) -> str:
        return f"{self.table_path(table)}/v{version:06d}"

    def exists(self, table: str) -> bool:
        return self.current_version(table) > 0

    def read(self, table: str, schema: T.StructType | None = None, version: int | None = None) -> DataFrame:
        """The last complete version (or ``version``); an empty frame of ``schema`` if none."""
        v = self.current_version(table) if version is None else version
        if v == 0:
            if schema is None:
                raise FileNotFoundError(f"no committed version of {table} under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(table, v))

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, key: tuple[str, ...] | None = None,
              version: int | None = None, publish: bool = True) -> int:
        """Write ``df`` as the next version and return its number (``key`` is used by subclasses).

        Without ``publish`` nobody reads the version until ``publish(table, version)`` is called.
        """
        v = version or self.next_version(table)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        seen = Observation(f"rows_{uuid.uuid4().hex[:12]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if not publish:
            writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        self._save(writer, table, v, key)
        fs.write_text(self.spark, f"{self.version_path(table, v)}/_ROWS", str(seen.get["n"]))
        return v

    def publish(self, table: str, version: int) -> None:
        """Make a version that was written without publishing the current one."""
        fs.write_text(self.spark, f"{self.version_path(table, version)}/_SUCCESS", "")

    def _save(self, writer, table: str, version: int, key: tuple[str, ...] | None) -> None:
        writer.parquet(self.version_path(table, version))

    def row_count(self, table: str, version: int | None = None) -> int:
        """Rows of a version, from the count recorded when it was written (scanned if absent)."""
        v = self.current_version(table) if version is None else version
        if v == 0:
            return 0
        marker = f"{self.version_path(table, v)}/_ROWS"
        if fs.exists(self.spark, marker):
            return int(fs.read_text(self.spark, marker))
        return self.spark.read.parquet(self.version_path(table, v)).count()

    def growing_row_count(self, table: str) -> int:
        """Rows of a growing table: the recorded counts of its segments since the last reset."""
        return sum(self.row_count(table, v) for v in self._growing_versions(table))

    def reset(self, table: str, schema: T.StructType) -> int:
        """Drop and recreate: a new, empty committed version with the declared schema.

        Growing tables read from it onward.  The mark that says so names the version and is written first;
        it counts once that version is committed, so a stop leaves either the old rows or none.
        """
        return self.replace_growing(table, self.spark.createDataFrame([], schema).coalesce(1))

    def replace_growing(self, table: str, df: DataFrame) -> int:
        """Let a growing table hold the rows of ``df`` and no others."""
        v = self.next_version(table)
        fs.write_text(self.spark, f"{self.table_path(table)}/_BASE-v{v:06d}", "")
        return self.write(table, df, version=v)

    def append(self, table: str, df: DataFrame) -> int:
        """Add rows to a growing table as a new segment version; earlier segments stay."""
        return self.write(table, df)

    def read_growing(self, table: str, schema: T.StructType, after: int = 0) -> DataFrame:
        """All committed segments since the last reset of a growing table, or those after version ``after``."""
        paths = [self.version_path(table, v) for v in self._growing_versions(table) if v > after]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append_path(self, table: str, part: str) -> str:
        """Folder for an append-only side table (rejects, change sets) of one run step."""
        return f"{self.table_path(table)}/{part}"

    def write_batch(self, table: str, batch: str, df: DataFrame) -> None:
        """Write the rows of one batch to a side table; writing the same batch again replaces them."""
        (df.withColumn(BATCH, F.lit(batch)).write.partitionBy(BATCH).option("partitionOverwriteMode", "dynamic")
           .mode("overwrite").parquet(self.table_path(table)))

    def read_batches(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows of a side table written by ``write_batch``."""
        if not fs.exists(self.spark, self.table_path(table)):
            return self.spark.createDataFrame([], schema)
        both = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
        return self.spark.read.schema(both).parquet(self.table_path(table)).drop(BATCH)

    def _growing_versions(self, table: str) -> list[int]:
        committed = self.versions(table)
        base = [v for v in committed if fs.exists(self.spark, f"{self.table_path(table)}/_BASE-v{v:06d}")]
        start = base[-1] if base else (committed[0] if committed else 0)
        return [v for v in committed if v >= start]

    def _last_attempt(self, table: str) -> int:
        """Highest version begun, committed or not, so a failed write is never reused."""
        nums = [int(m.group(1)) for m in (_ATTEMPT.match(n) for n in fs.list_names(self.spark, self.table_path(table))) if m]
        return max(nums) if nums else 0


class BucketedTableStore(TableStore):
    """A ``TableStore`` whose keyed versions are also catalog tables bucketed by key.

    Each keyed version is written with ``bucketBy(buckets, *key)`` and
    ``sortBy(*key)`` at its usual path and registered as an external table
    ``<prefix><table>_v<n>``.  A join on the key with a side hash-partitioned
    into as many partitions then reads the stored version without a shuffle:
    the change-set join and the delta's anti join move only incoming rows.
    The catalog entry lasts as long as the session's catalog; without it the
    version is still read by path, correctly but without bucketing.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int, prefix: str = "snapsync_"):
        super().__init__(spark, root)
        self.buckets = buckets
        self.prefix = prefix

    def catalog_name(self, table: str, version: int) -> str:
        return f"{self.prefix}{table}_v{version:06d}"

    def _save(self, writer, table: str, version: int, key: tuple[str, ...] | None) -> None:
        if not key:
            return super()._save(writer, table, version, key)
        (writer.option("path", self.version_path(table, version))
               .bucketBy(self.buckets, *key).sortBy(*key)
               .saveAsTable(self.catalog_name(table, version)))

    def read(self, table: str, schema: T.StructType | None = None, version: int | None = None) -> DataFrame:
        v = self.current_version(table) if version is None else version
        name = self.catalog_name(table, v)
        if v and self.spark.catalog.tableExists(name):
            return self.spark.table(name)
        return super().read(table, schema, version)
