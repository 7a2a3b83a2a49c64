"""Mixing sources to target weights, block by block.

1. Each source's documents stand in one line of words, cut into blocks of fixed length.
2. The mix is dealt to output shards.  For each shard the number of blocks from each source is drawn
   from a multinomial over what the sources still owe, so shards vary but the whole mix keeps its weights.
3. A slot counts through its source's blocks in a pseudorandom order: a keyed permutation of their
   indexes, another one on each pass.  Slots and blocks then meet in a join on source and index.

No text moves: blocks are ranges of words, and only their numbers are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_root
from .rows import free_name
from .textarrays import mix, text_slices, words


def capped_targets(sizes: Sequence[int], weights: Sequence[float], max_passes: float = 3.0) -> np.ndarray:
    """Share the total size by weight; no source gives more than ``max_passes`` times its size.

    What a capped source cannot give is shared again among the others by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    caps, target = max_passes * sizes, np.zeros(len(sizes))
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - target[~open_].sum()
        share = left * weights / weights[open_].sum()
        over = open_ & (share > caps)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over] = caps[over]
        open_ &= ~over
    return target


def draw_shards(quotas: np.ndarray, shard_blocks: int, seed: int) -> np.ndarray:
    """Blocks per (shard, source): multinomial draws over the quotas that are left.

    A draw beyond a source's remaining quota is drawn again from the others, so columns sum to quotas.
    """
    random, left, out = np.random.default_rng(seed), quotas.astype(np.int64).copy(), []
    while left.sum():
        want, taken = min(shard_blocks, int(left.sum())), np.zeros(len(left), np.int64)
        while want:
            draw = np.minimum(random.multinomial(want, left / left.sum()), left)
            taken += draw
            left -= draw
            want -= int(draw.sum())
        out.append(taken)
    return np.array(out, np.int64).reshape(len(out), len(quotas))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1 for each key, applied to ``index``.

    A four-round Feistel network permutes the next power of four; numbers outside the range walk on
    along their cycle until they are inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] * np.uint64(4) + np.uint64(turn)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _slots(spark: SparkSession, shards: np.ndarray, n_blocks: np.ndarray, seed: int, step: int = 100_000) -> DataFrame:
    """One row per slot of the mix: shard, source number, pass and block.

    The driver sends one row per shard and source; tasks count out the slots, ``step`` at a time.
    """
    before = np.cumsum(shards, axis=0) - shards
    rows = [(int(i), int(s), int(before[i, s]), int(shards[i, s]), int(n_blocks[s]))
            for i, s in zip(*np.nonzero(shards), strict=True)]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                for first in range(r.first, r.first + r.n, step):
                    slot = np.arange(first, min(first + step, r.first + r.n))
                    turn = slot // r.n_blocks
                    key = mix(turn.astype(np.uint64) + np.uint64((r.source_no << 24) + (seed << 48)))
                    block = permuted(slot % r.n_blocks, np.full(len(slot), r.n_blocks), key)
                    yield pd.DataFrame({"shard": r.shard, "source_no": r.source_no, "turn": turn, "block": block})

    table = spark.createDataFrame(rows, "shard long, source_no int, first long, n long, n_blocks long")
    return table.repartition(max(1, min(len(rows), 10_000))).mapInPandas(expand, "shard long, source_no int, turn long, block long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_passes: int = 3, block_words: int = 128,
                shard_blocks: int = 65_536, max_shards: int = 5_000, seed: int = 0, text_col: str = "text", source_col: str = "source",
                order_col: str = "doc_id", bucket_rows: int = 20_000, carry: tuple[str, ...] = ()) -> DataFrame:
    """Which words of which document stand where in the mix.

    Sources in code point order, null last, take ``weights`` in turn.  Every row of ``docs`` comes back
    with ``row`` (its number), ``order_col``, the columns ``carry``, ``source_no``, ``size`` (words), ``source_size``, ``target``,
    ``begin`` (its place in the source's line of words) and ``spans``: per pass, block and shard taken, the
    first and last + 1 word of the document (null for a document that is not taken).  Null and empty texts
    have no words and are never taken; repeated rows are documents of their own; an empty table gives no
    rows.  Repeated runs give the same mix.  Shards hold ``shard_blocks`` blocks, or more where the mix would
    otherwise need over ``max_shards`` of them, so what the driver draws does not grow with the data.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "mixing")
    # Number of words: places where a word begins.
    size = F.coalesce(F.regexp_count(text_col, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    (docs.select(F.col(order_col), *carry, F.col(source_col).cast("string").alias("source"), size.alias("size"),
                 F.xxhash64(text_col).alias("text_hash")).write.parquet(f"{root}/sizes"))
    sizes = spark.read.parquet(f"{root}/sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))  # one row per source
    source_sizes = [r["size"] for r in totals]
    target = capped_targets(source_sizes, [weights[i % len(weights)] for i in range(len(totals))], max_passes)
    n_blocks = np.array([-(-s // block_words) for s in source_sizes], np.int64)
    quotas = np.array([round(t / s * n) if s else 0 for t, s, n in zip(target, source_sizes, n_blocks, strict=True)],
                      np.int64)
    sources = spark.createDataFrame(
        [(i, r.source, int(r["size"]), float(t)) for i, (r, t) in enumerate(zip(totals, target, strict=True))],
        "source_no int, source string, source_size long, target double")

    # Places in a source's line: running sums inside small buckets, then bucket totals.
    buckets = max(64, math.ceil(sum(r.n for r in totals) / bucket_rows))
    rows = (sizes.join(F.broadcast(sources) if len(totals) <= 10_000 else sources,
                       sizes["source"].eqNullSafe(sources["source"])).drop("source")
                 .withColumn("bucket", F.pmod(F.xxhash64(order_col, "text_hash"), F.lit(buckets)).cast("int")))
    inside = Window.partitionBy("source_no", "bucket").orderBy(order_col, "text_hash", "size")
    placed = (rows.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn("place", F.row_number().over(inside)))
    over = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
                  .select("source_no", "bucket", F.coalesce(F.sum("n").over(over), F.lit(0)).alias("start")))
    placed = (placed.join(starts, ["source_no", "bucket"])
                    .withColumn("begin", F.col("start") + F.col("upto") - F.col("size"))
                    .withColumn("row", F.concat_ws("-", "source_no", "bucket", "place"))
                    .select("row", order_col, *carry, "text_hash", "source_no", "size", "source_size", "target", "begin"))
    placed.write.parquet(f"{root}/placed")
    placed = spark.read.parquet(f"{root}/placed")

    shard_blocks = max(shard_blocks, math.ceil(int(quotas.sum()) / max_shards))
    slots = _slots(spark, draw_shards(quotas, shard_blocks, seed), n_blocks, seed)
    chosen = slots.groupBy("source_no", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "shard"))).alias("uses"))  # at most max_passes entries
    parts = (placed.filter("size > 0")
                   .withColumn("block", F.explode(F.sequence(F.expr(f"begin div {block_words}"),
                                                             F.expr(f"(begin + size - 1) div {block_words}"))))
                   .select("row", "source_no", "block",
                           F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0)).alias("first"),
                           F.least((F.col("block") + 1) * block_words - F.col("begin"), F.col("size")).alias("last"))
                   .join(chosen, ["source_no", "block"]))
    spans = parts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last", "uses"))).alias("spans"))
    return placed.join(spans, "row", "left")


def words_taken() -> F.Column:
    """Words that the mix takes from a document, repeats counted."""
    return F.coalesce(F.aggregate("spans", F.lit(0).cast("long"),
                                  lambda n, s: n + (s["last"] - s["first"]) * F.size(s["uses"])), F.lit(0).cast("long"))


def mixed_texts(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, with one row per run of words that a pass takes from a document.

    A run keeps the white space between its words; ``length_col``, where ``docs`` has it, is counted anew.
    Documents that are not taken have no row.
    """
    number = free_name(docs, "row_number")
    path = f"{new_run_root(docs.sparkSession, 'mixed-texts')}/numbered"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    taken = mix_sources(numbered, text_col=text_col, carry=(number,), **options).filter("spans is not null")
    spans = free_name(docs, "spans")
    with_spans = numbered.join(taken.select(number, F.col("spans").alias(spans)), number).drop(number)
    at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(at)):
                found, rows, parts = words(texts), [], []
                data = texts.data.tobytes()
                for i, blocks in enumerate(batch.column(spans).slice(texts.first, len(texts)).to_pylist()):
                    starts, ends = found.starts[found.bounds[i]:], found.ends[found.bounds[i]:]
                    for first, last in runs_by_pass(blocks):
                        rows.append(texts.first + i)
                        parts.append(data[starts[first]:ends[last - 1]].decode("utf-8"))
                out = batch.take(pa.array(rows, pa.int64())).drop_columns([spans])
                yield out.set_column(at, text_col, pa.array(parts, pa.string()))

    out = with_spans.select(*docs.columns, spans).mapInArrow(cut, docs.schema)
    if length_col in docs.columns:
        out = out.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return out


def runs_by_pass(spans: list[dict]) -> list[tuple[int, int]]:
    """First and last + 1 word of each run that a pass takes; neighbouring blocks of one pass are one run."""
    out, open_runs = [], {}
    for span in spans:  # in the order of the text
        for turn in [use["turn"] for use in span["uses"]]:
            run = open_runs.get(turn)
            if run and run[1] == span["first"]:
                run[1] = span["last"]
            else:
                open_runs[turn] = [span["first"], span["last"]]
                out.append(open_runs[turn])
    return [tuple(run) for run in out]


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", words_taken().alias("taken"))
