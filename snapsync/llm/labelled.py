"""Fitting small models on a bounded sample of labelled documents, in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out_fold(id_col: str, folds: int, fold: int) -> Column:
    """True for ids whose CRC-32 (of the id as text) leaves ``fold`` modulo ``folds``; false for null ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, per_label: int,
                    text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Texts with label 0 or 1, about ``per_label`` of each, picked by a hash of the id.

    ``usable`` is a condition on the labels table (say, outside the held-out fold).  An id with several
    labels takes the largest; null labels are ignored.  The picked ids are few by construction, so they
    are broadcast and the texts are not shuffled.
    """
    known = (labels.filter(usable & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
                   .groupBy(id_col).agg(F.max(label_col).cast("int").alias("label")))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for k, n in (sizes or {0: 1}).items() for x in (k, per_label / n * 1e6)])
    picked = known.filter(draw < share[F.col("label")])
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), id_col).select("text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Array, Any], Any]) -> Any:
    """Run ``fit(texts, labels)`` over the whole sample in one task and return its (small) model.

    Rows are sorted first, so that a repeated run learns the same model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("text", "ascending"), ("label", "ascending")])
        model = fit(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else fit(pa.array([], pa.string()), np.zeros(0, np.int32))


def score_rows(docs: DataFrame, score: Callable[[pa.Array], Any], fold: tuple[int, int], threshold: float,
               text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), id_col: str = "doc_id") -> DataFrame:
    """The columns ``keep`` of every row, whether it is held out, its score and the 0/1 prediction."""
    schema = ", ".join(f"k{i} {docs.select(c).schema[0].dataType.simpleString()}" for i, c in enumerate(keep))
    names = [f"k{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns[1:], pa.array(score(batch.column(0)), pa.float64())],
                                  names=[*names, "held_out", "score"])

    rows = docs.select(F.col(text_col).alias("text"), *[F.col(c).alias(n) for c, n in zip(keep, names, strict=True)],
                       held_out_fold(id_col, *fold).alias("held_out"))
    return (rows.mapInArrow(run, f"{schema}, held_out boolean, score double")
                .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
                .withColumnsRenamed(dict(zip(names, keep, strict=True))))
