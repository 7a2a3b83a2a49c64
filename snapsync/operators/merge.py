"""Keyed merges of snapshot rows into stored tables, expressed as joins.

Stored tables are plain Parquet, so the keyed upsert (insert new keys,
replace a row whose hash differs, keep the rest, never delete) is a join:
either one full outer join with guarded values, or a small delta applied to
the target with an anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import HASH_COLUMN, TableSpec

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"


def last_row_wins(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values.

    Implemented as ``max(struct(order..., values...))`` so that map-side
    partial aggregation collapses hot keys before the shuffle, and ties
    (identical copies) resolve deterministically.
    """
    values = [c for c in columns if c not in key and c not in order]
    packed = F.max(F.struct(*[F.col(o) for o in order], *[F.col(c) for c in values])).alias("_w")
    return (df.groupBy(*key).agg(packed)
              .select(*[F.col(k) for k in key], *[F.col(f"_w.{c}").alias(c) for c in values],
                      *[F.col(f"_w.{o}").alias(o) for o in order]))


def change_class(new_hash: Column, old_hash: Column) -> Column:
    """new when there is no stored hash, changed when the hashes differ, else unchanged."""
    return (F.when(old_hash.isNull(), F.lit(NEW))
             .when(new_hash != old_hash, F.lit(CHANGED))
             .otherwise(F.lit(UNCHANGED)))


def change_detection(incoming: DataFrame, target: DataFrame, key: Sequence[str],
                     hash_col: str = HASH_COLUMN) -> DataFrame:
    """Incoming rows with ``change_class``; only key and hash are read from the target."""
    stored = target.select(*key, F.col(hash_col).alias("_stored_hash"))
    joined = incoming.join(stored, list(key), "left")
    return (joined.withColumn("change_class", change_class(F.col(hash_col), F.col("_stored_hash")))
                  .drop("_stored_hash"))


def guarded_value(column: str, new_hash: Column, old_hash: Column, new: Column, old: Column) -> Column:
    """A column takes its incoming value only when the incoming hash differs from the stored one."""
    take_new = new_hash.isNotNull() & (old_hash.isNull() | (new_hash != old_hash))
    return F.when(take_new, new).otherwise(old).alias(column)


def guarded_upsert(target: DataFrame, incoming: DataFrame, spec: TableSpec,
                   hash_col: str = HASH_COLUMN) -> DataFrame:
    """Full outer join of stored and incoming rows with every column hash-guarded.

    New keys are inserted, rows whose hash differs are replaced whole, stored
    keys absent from ``incoming`` stay; nothing is deleted.
    """
    t = target.select(*spec.key, *[F.col(c).alias(f"_t_{c}") for c in (*spec.values, hash_col)])
    i = incoming.select(*spec.key, *[F.col(c).alias(f"_i_{c}") for c in (*spec.values, hash_col)])
    joined = t.join(i, list(spec.key), "full")
    nh, oh = F.col(f"_i_{hash_col}"), F.col(f"_t_{hash_col}")
    cols = [guarded_value(c, nh, oh, F.col(f"_i_{c}"), F.col(f"_t_{c}")) for c in (*spec.values, hash_col)]
    return joined.select(*spec.key, *cols)


def apply_delta(target: DataFrame, delta: DataFrame, spec: TableSpec,
                hash_col: str = HASH_COLUMN) -> DataFrame:
    """Replace or insert the rows of a delta (new and changed rows) into the target.

    Equal to ``guarded_upsert`` when the delta holds exactly the incoming rows
    classed new or changed.  The delta is usually small, so the anti join is
    broadcast by size and the target is only scanned, not shuffled.
    """
    cols = [*spec.columns, hash_col]
    kept = target.join(delta.select(*spec.key), list(spec.key), "left_anti")
    return kept.select(*cols).unionByName(delta.select(*cols))
