"""Quality classifier: logistic regression on hashed word n-grams, learned online.

Tokens are runs of letters and digits and runs of marks, as written.  A text's features are its single
tokens and pairs of tokens, hashed into a fixed table, each weighted by its share of the text; a token
that repeats the one before it counts as one feature of its own.  Weights follow the regularised
leader (FTRL-Proximal), which keeps rare features at zero.  Scoring is a sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .labelled import fit_in_one_task, held_out_fold, labelled_sample, score_rows
from .textarrays import runs, span_hashes, sum_by_text, text_slices

BITS = 18
SCALE = 20.0
_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
for _a, _b in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _KIND[_a:_b] = 1


def features(texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and the bounds of each text's features (two per token)."""
    found = runs(texts, _KIND[texts.data])
    hashes = span_hashes(texts.data, found.starts, found.ends)
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[:len(hashes)]
    first = found.bounds[:-1][found.counts > 0]
    before[first] = 1
    pairs = np.where(before == hashes, np.uint64(2), hashes * np.uint64(0x9E3779B97F4A7C15) + before * np.uint64(31))
    out = np.empty((len(hashes), 2), np.int64)
    out[:, 0] = hashes >> np.uint64(64 - BITS)
    out[:, 1] = (pairs * np.uint64(0xD1342543DE82EF95)) >> np.uint64(64 - BITS)
    return out.ravel(), 2 * found.bounds


def learn(texts: pa.Array, labels: np.ndarray, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """FTRL-Proximal over the sample, one text at a time; the last weight is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = []
    for part in text_slices(texts):
        found, bounds = features(part)
        for i in range(len(part)):
            keys, counts = np.unique(found[bounds[i]:bounds[i + 1]], return_counts=True)
            rows.append((np.append(keys, 1 << BITS), np.append(SCALE * counts / max(counts.sum(), 1), 1.0)))

    def weights(zk, nk):
        return np.where(np.abs(zk) <= l1, 0.0, (np.sign(zk) * l1 - zk) / ((beta + np.sqrt(nk)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            keys, x = rows[i]
            w = weights(z[keys], n[keys])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            g = (p - labels[i]) * x
            step = (np.sqrt(n[keys] + g * g) - np.sqrt(n[keys])) / alpha
            z[keys] += g - step * w
            n[keys] += g * g
    return weights(z, n).astype(np.float32)


def scorer(weights: np.ndarray):
    """A function from a text column to scores between 0 and 1."""
    def score(column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for part in text_slices(column):
            found, bounds = features(part)
            total = sum_by_text(weights[found].astype(np.float64), bounds)
            x = SCALE * total / np.maximum(np.diff(bounds), 1) + weights[-1]
            out.append(1 / (1 + np.exp(-np.clip(x, -30, 30))))
        return np.concatenate(out)

    return score


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", fold: tuple[int, int] = (5, 0),
                  per_label: int = 4000, threshold: float = 0.3, text_col: str = "text",
                  keep: tuple[str, ...] = ("doc_id",), id_col: str = "doc_id") -> DataFrame:
    """Score every row of ``docs``; labels are learned outside the held-out fold only.

    At most about ``per_label`` texts of each label are learned from.  Null and empty texts get the score
    of a text without words; equal texts get equal scores.  Without usable labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, ~held_out_fold(id_col, *fold), per_label, text_col, id_col)
    weights = fit_in_one_task(sample, learn)
    return score_rows(docs, scorer(weights), fold, threshold, text_col, keep, id_col)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
