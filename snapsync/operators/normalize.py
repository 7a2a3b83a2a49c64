"""Splitting list columns into tokens and keeping a dimension and bridge in step.

A list cell is cleaned (null markers removed, spaces trimmed), split at
commas, optionally capped to its first places, and each piece trimmed; empty
pieces are dropped after numbering.  Tokens are grouped into classes under a
collation, new classes get dense ids after the largest stored id in binary
order of their names, and (owner, id) pairs form the bridge.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import NULL_MARKER, collated, list_pieces
from ..spec import ListSpec

# New names that one task numbers.
ROWS_PER_RANGE = 2_000_000

_CLASS = "_class"


def split_explode(df: DataFrame, key: Sequence[str], column: str, max_tokens: int | None = None,
                  sentinel: str = NULL_MARKER) -> DataFrame:
    """One row per kept piece: ``key``, position (1-based, before empties are dropped), token."""
    exploded = (df.filter(F.col(column).isNotNull())
                  .select(*key, F.posexplode(list_pieces(column, max_tokens, ",", sentinel))
                          .alias("_pos", "_piece")))
    return (exploded.select(*key, (F.col("_pos") + 1).cast("int").alias("position"),
                            F.trim(F.col("_piece")).alias("token"))
                    .filter(F.col("token") != F.lit("")))


def token_classes(tokens: DataFrame, owner: str, collation: str | None) -> DataFrame:
    """One row per class: name (binary smallest spelling), spellings, owners with any spelling."""
    return (tokens.groupBy(collated("token", collation).alias(_CLASS))
                  .agg(F.min("token").alias("name"),
                       F.count_distinct("token").alias("spellings"),
                       F.count_distinct(owner).alias("owners")))


def assign_ids(df: DataFrame, order_col: str, id_col: str, start: int, n: int | None = None,
               rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Dense integer ids ``start + 1, start + 2, ...`` in binary order of a unique column.

    Rows are range-partitioned and checkpointed, so every partition's row count
    fixes its id offset and each task numbers its own rows; no task sees more
    than one range.
    """
    n = df.count() if n is None else n
    parts = max(1, math.ceil(n / rows_per_range))
    ranged = (df.repartitionByRange(parts, F.col(order_col)).sortWithinPartitions(order_col)
                .checkpoint(eager=True)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_rank", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(id_col, (F.lit(start) + F.col("_off") + F.col("_rank") + 1).cast("int"))
                  .drop("_pid", "_rank", "_off"))


def max_id(dimension: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty dimension (a one-value aggregate)."""
    row = dimension.agg(F.max(id_col).alias("m")).first()
    return int(row["m"] or 0)


def fresh_classes(dimension: DataFrame, tokens: DataFrame, spec: ListSpec, owner: str) -> DataFrame:
    """Names (binary smallest spelling) of token classes the dimension does not hold yet."""
    classes = token_classes(tokens, owner, spec.collation)
    stored = dimension.select(collated(spec.name_column, spec.collation).alias(_CLASS))
    return classes.join(stored, _CLASS, "left_anti").select(F.col("name").alias(spec.name_column))


def new_dimension_rows(dimension: DataFrame, tokens: DataFrame, spec: ListSpec, owner: str,
                       start: int | None = None, n: int | None = None) -> DataFrame:
    """Ids and names for token classes not stored yet; stored ids and names never change.

    ``start`` is the largest stored id (read from the dimension when not given).
    """
    fresh = fresh_classes(dimension, tokens, spec, owner)
    start = max_id(dimension, spec.id_column) if start is None else start
    with_ids = assign_ids(fresh, spec.name_column, spec.id_column, start, n=n)
    return with_ids.select(spec.id_column, spec.name_column)


def dimension_lookup(tokens: DataFrame, dimension: DataFrame, spec: ListSpec) -> DataFrame:
    """Tokens with the id of the stored name they equal under the collation (inner join).

    The dimension is read from written files, so the planner knows its size and
    broadcasts it while it stays under the broadcast threshold; beyond that the
    same join runs as a shuffle join.
    """
    dim = dimension.select(collated(spec.name_column, spec.collation).alias(_CLASS), spec.id_column)
    return tokens.withColumn(_CLASS, collated("token", spec.collation)).join(dim, _CLASS).drop(_CLASS)


def bridge_pairs(tokens: DataFrame, owner: str, spec: ListSpec, dimension: DataFrame | None = None) -> DataFrame:
    """Distinct (owner, id) pairs, or (owner, token) pairs for lists without a dimension."""
    if spec.dimension is None:
        return tokens.select(owner, F.col("token").alias(spec.token_column)).distinct()
    distinct_tokens = tokens.select(owner, "token").distinct()
    return dimension_lookup(distinct_tokens, dimension, spec).select(owner, spec.id_column).distinct()


def new_bridge_rows(bridge: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs not stored yet; stored pairs are never removed."""
    return pairs.join(bridge, list(pairs.columns), "left_anti")
