"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (columns a, b) but the roots.

    The root is the component's smallest node.  Each round ties every node's larger neighbours, then
    its smaller ones, to its smallest neighbour, until all components are stars.  Rounds are written to
    ``work_dir``, so no lineage builds up and nothing is gathered.
    """
    spark = edges.sparkSession
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, turn = None, 0
    while True:
        path = f"{work_dir}/round={turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, turn = now, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        ties = larger.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = ties.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
