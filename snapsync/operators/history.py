"""Comparisons across snapshots and version history of stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..spec import HASH_COLUMN, TableSpec

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def consecutive_pairs(spark: SparkSession, dates: Sequence, date_col: str = "snapshot_date") -> DataFrame:
    """(snapshot_date, next_snapshot) for consecutive dates: a tiny table, one row per snapshot."""
    rows = [(a, b) for a, b in zip(dates[:-1], dates[1:])]
    return spark.createDataFrame(rows, f"{date_col} date, next_snapshot date")


def pair_snapshots(prepared: DataFrame, pairs: DataFrame, spec: TableSpec,
                   date_col: str = "snapshot_date") -> DataFrame:
    """Full outer join of each prepared snapshot with the next one, by key.

    ``prepared`` holds one row per (snapshot, key).  Every snapshot is tagged
    with the pair it starts and the pair it ends, so all pairs are compared in
    one join keyed by (to_snapshot, key).
    """
    tagged_from = (prepared.join(F.broadcast(pairs), date_col)
                           .select(F.col(date_col).alias("from_snapshot"), F.col("next_snapshot").alias("to_snapshot"),
                                   *spec.key, *[F.col(c).alias(f"_a_{c}") for c in (*spec.values, HASH_COLUMN)]))
    ends = pairs.select(F.col(date_col).alias("from_snapshot"), F.col("next_snapshot").alias(date_col))
    tagged_to = (prepared.join(F.broadcast(ends), date_col)
                         .select(F.col(date_col).alias("to_snapshot"), F.col("from_snapshot").alias("_from2"),
                                 *spec.key, *[F.col(c).alias(f"_b_{c}") for c in (*spec.values, HASH_COLUMN)]))
    joined = tagged_from.join(tagged_to, ["to_snapshot", *spec.key], "full")
    return joined.withColumn("from_snapshot", F.coalesce("from_snapshot", "_from2")).drop("_from2")


def snapshot_diff(paired: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys added, removed or changed between consecutive snapshots."""
    a, b = F.col(f"_a_{HASH_COLUMN}"), F.col(f"_b_{HASH_COLUMN}")
    change = (F.when(a.isNull(), F.lit(ADDED)).when(b.isNull(), F.lit(REMOVED))
               .when(a != b, F.lit(CHANGED)))
    return (paired.withColumn("change", change).filter(F.col("change").isNotNull())
                  .select("from_snapshot", "to_snapshot", *spec.key, "change"))


def changed_columns(paired: DataFrame, spec: TableSpec) -> DataFrame:
    """For keys in both snapshots with different hashes, the declared columns whose values differ."""
    a, b = F.col(f"_a_{HASH_COLUMN}"), F.col(f"_b_{HASH_COLUMN}")
    names = F.array(*[F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in spec.values])
    return (paired.filter(a.isNotNull() & b.isNotNull() & (a != b))
                  .select("to_snapshot", *spec.key,
                          F.filter(names, lambda x: x.isNotNull()).alias("changed_columns")))


def opened_versions(changes: DataFrame, spec: TableSpec, snapshot_date) -> DataFrame:
    """The versions that one merge starts: its new and changed rows, valid from its snapshot."""
    return changes.select(*spec.key, F.lit(snapshot_date).cast("date").alias("valid_from"), *spec.values, HASH_COLUMN)


def with_validity(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions with ``valid_to``, the start of the key's next version (null for the current one)."""
    w = Window.partitionBy(*spec.key).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w))
