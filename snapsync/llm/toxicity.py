"""Toxicity classifier: averaged subword embeddings under a linear softmax, trained jointly.

A word's vector is the mean of the embeddings of its character n-grams and of the word itself, all
hashed into one table, so an unseen misspelling shares most of its vectors with the known word.  A
short window of words is the mean of its words, and a linear softmax tells whether it is toxic.  A
text is as toxic as its worst window: in a long text a few insults would vanish in an overall mean.

Only whole texts are labelled.  Training first gives every window the label of its text, then goes on
with the worst window of each toxic text against all windows of clean texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import fit_in_one_task, held_out_fold, labelled_sample, score_rows
from .rows import rows_where
from .textarrays import Texts, Words, lower_ascii, runs, span_hashes, text_slices

BITS = 18
DIMENSIONS = 8
WINDOW = 6
NGRAMS = (3, 4, 5)
SLICE_BYTES = 1 << 19  # a text's subwords take some hundred times its size in memory
TOXIC_FROM = 0.3  # the score from which a text counts as toxic
_LETTER = np.zeros(256, np.uint8)
for _a, _b in ((48, 58), (97, 123), (128, 256)):
    _LETTER[_a:_b] = 1


def split(texts: Texts) -> tuple[np.ndarray, Words, np.ndarray]:
    """Lower-cased bytes, the runs of letters and digits in them, and a hash of each."""
    data = lower_ascii(texts.data)
    found = runs(texts, _LETTER[data])
    return data, found, span_hashes(data, found.starts, found.ends)


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray):
    """Yield (word number, table row) arrays: each word itself, then its n-grams with its edges marked."""
    lengths = ends - starts
    yield np.arange(len(starts)), (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    if not len(starts):
        return
    # Words laid out with a zero before each and after the last.
    at = np.cumsum(lengths + 1) - lengths - 1
    word = np.repeat(np.arange(len(starts)), lengths + 1)
    place = np.arange(len(word)) - at[word]
    laid = np.zeros(len(word) + max(NGRAMS), np.uint32)
    inside = np.flatnonzero(place)
    laid[inside] = data[starts[word[inside]] + place[inside] - 1]
    rolled = np.zeros(len(word), np.uint32)
    for k in range(max(NGRAMS)):
        rolled = rolled * np.uint32(0x01000193) + laid[k:k + len(word)] + np.uint32(1)
        if k + 1 in NGRAMS:
            whole = np.flatnonzero(place <= lengths[word] + 1 - k)
            spread = (rolled[whole] ^ (rolled[whole] >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield word[whole], (spread >> np.uint32(32 - BITS)).astype(np.int64)


def word_values(table: np.ndarray, data: np.ndarray, found: Words, hashes: np.ndarray) -> np.ndarray:
    """Per word, the mean of ``table`` over its subwords."""
    total, count = np.zeros(len(found.starts)), np.zeros(len(found.starts))
    for word, row in subwords(data, found.starts, found.ends, hashes):
        total += np.bincount(word, table[row], len(total))
        count += np.bincount(word, minlength=len(total))
    return total / np.maximum(count, 1)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window and the text it belongs to; windows never cross texts."""
    counts = np.diff(bounds)
    n = -(-counts // WINDOW)
    text = np.repeat(np.arange(len(counts)), n)
    number = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    return bounds[:-1][text] + number * WINDOW, text


def worst_windows(values: np.ndarray, bounds: np.ndarray, empty: float) -> np.ndarray:
    """Per text, the highest mean of a window's word values (``empty`` for a text without words)."""
    out = np.full(len(bounds) - 1, empty)
    first, text = windows(bounds)
    if len(first):
        means = np.add.reduceat(values, first) / np.diff(np.append(first, len(values)))
        np.maximum.at(filled := np.full(len(out), -np.inf), text, means)
        out = np.where(np.isfinite(filled), filled, empty)
    return out


class _Adam:
    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.t = value, rate, 0
        self.m, self.v = np.zeros_like(value), np.zeros_like(value)

    def step(self, gradient: np.ndarray) -> None:
        self.t += 1
        self.m += 0.1 * (gradient - self.m)
        self.v += 0.01 * (gradient * gradient - self.v)
        size = self.rate / (1 - 0.9 ** self.t)
        self.value -= (size * self.m / (np.sqrt(self.v / (1 - 0.99 ** self.t)) + 1e-8)).astype(self.value.dtype)


def learn(texts: pa.Array, labels: np.ndarray, steps: int = 30, rounds: int = 4, decay: float = 1e-6) -> dict:
    """Train embeddings and softmax on the sample; returns each table row's value and the calibration."""
    if len(set(labels.tolist())) < 2:
        return {"table": np.zeros(1 << BITS, np.float32), "slope": 0.0, "offset": 0.0, "empty": 0.0}
    # Distinct words with their subwords, and each text as numbers of distinct words.
    seen: dict[str, np.ndarray] = {"hash": np.zeros(0, np.uint64)}
    grams, owners, sequence, bounds, n_words = [], [], [], [np.zeros(1, np.int64)], 0
    for part in text_slices(texts, SLICE_BYTES):
        data, found, hashes = split(part)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        fresh = ~np.isin(distinct, seen["hash"])
        new = first[fresh]
        order = np.argsort(new)
        new = new[order]
        for word, row in subwords(data, found.starts[new], found.ends[new], hashes[new]):
            owners.append((word + n_words).astype(np.int32))
            grams.append(row.astype(np.int32))
        n_words += len(new)
        seen["hash"] = np.concatenate([seen["hash"], hashes[new]])
        by_hash = np.argsort(seen["hash"])
        number = by_hash[np.searchsorted(seen["hash"], distinct, sorter=by_hash)]
        sequence.append(number[back])
        bounds.append(found.bounds[1:] + bounds[-1][-1])
    sequence, bounds = map(np.concatenate, (sequence, bounds))
    # The subwords of each word side by side: sums over them need no list of owners, which would be as long.
    owners = np.concatenate(owners)
    n_grams = np.bincount(owners, minlength=n_words)  # the word itself is one, so none is zero
    grams = np.concatenate(grams)[np.argsort(owners, kind="stable")]
    first_gram = np.append(0, np.cumsum(n_grams))
    del owners, seen
    # Words in parts of a million subwords or so, which bounds the numbers made for them in every step.
    edges = np.unique(np.append(np.searchsorted(first_gram, np.arange(0, len(grams), 1 << 20)), n_words)).tolist()
    parts = [(slice(i, j), slice(first_gram[i], first_gram[j])) for i, j in zip(edges, edges[1:])]
    first, text = windows(bounds)
    sizes = np.diff(np.append(first, len(sequence)))
    window_of = np.repeat(np.arange(len(first)), sizes)
    toxic = labels[text] == 1

    random = np.random.default_rng(0)
    embeddings = _Adam(random.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32), 0.02)
    softmax = _Adam(random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), 0.02)
    bias = _Adam(np.zeros(1), 0.05)

    def forward():
        # The softmax is linear, so means of vectors and means of their projections are the same.
        table = embeddings.value @ (softmax.value[:, 1] - softmax.value[:, 0])
        wide = table.astype(np.float64)
        per_word = np.concatenate([np.add.reduceat(wide[grams[of]], first_gram[w] - of.start) for w, of in parts]) / n_grams
        return table, np.add.reduceat(per_word[sequence], first) / sizes

    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    for turn in range(rounds):
        if turn:
            _, means = forward()
            worst = np.lexsort((means, text))
            worst = worst[np.append(text[worst][1:] != text[worst][:-1], True)]  # the last of each text
            chosen = np.zeros(len(first), bool)
            chosen[worst] = True
            weight = np.where(toxic, chosen * 0.5 / max((toxic & chosen).sum(), 1), 0.5 / max((~toxic).sum(), 1))
            # Clean texts count by their worst windows as well.
            weight += np.where(~toxic & chosen, 0.5 / max((~toxic & chosen).sum(), 1), 0)
        for _ in range(steps):
            _, means = forward()
            p = 1 / (1 + np.exp(-np.clip(means * 10 + bias.value[0], -30, 30)))
            error = (p - toxic) * weight
            per_word = np.bincount(sequence, (10 * error / sizes)[window_of], n_words) / n_grams
            per_row = sum(np.bincount(grams[of], np.repeat(per_word[w], n_grams[w]), 1 << BITS) for w, of in parts)
            difference = softmax.value[:, 1] - softmax.value[:, 0]
            toward = per_row @ embeddings.value
            embeddings.step(np.outer(per_row, difference).astype(np.float32) + decay * embeddings.value)
            softmax.step(np.stack([-toward, toward], axis=1).astype(np.float32))
            bias.step(np.array([error.sum()]))
    table, means = forward()
    # Calibrate on whole texts: probability as a function of the worst window.
    worst = np.full(len(labels), -np.inf)
    np.maximum.at(worst, text, means)
    empty = float(np.median(worst[np.isfinite(worst) & (labels == 0)]))
    x, y = 10 * np.where(np.isfinite(worst), worst, empty), labels
    slope, offset = _Adam(np.ones(1), 0.05), _Adam(np.zeros(1), 0.05)
    for _ in range(400):
        error = 1 / (1 + np.exp(-np.clip(x * slope.value + offset.value, -30, 30))) - y
        slope.step(np.array([(error * x).mean() + 1e-3 * slope.value[0]]))
        offset.step(np.array([error.mean()]))
    return {"table": table.astype(np.float32), "slope": 10 * float(slope.value[0]), "offset": float(offset.value[0]),
            "empty": empty}


def scorer(model: dict):
    """A function from a text column to scores between 0 and 1."""
    def score(column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for part in text_slices(column, SLICE_BYTES):
            data, found, hashes = split(part)
            worst = worst_windows(word_values(model["table"], data, found, hashes), found.bounds, model["empty"])
            out.append(1 / (1 + np.exp(-np.clip(worst * model["slope"] + model["offset"], -30, 30))))
        return np.concatenate(out)

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", fold: tuple[int, int] = (4, 2),
                   per_label: int = 2000, threshold: float = TOXIC_FROM, text_col: str = "text",
                   keep: tuple[str, ...] = ("doc_id",), id_col: str = "doc_id") -> DataFrame:
    """Score every row of ``docs``; labels are learned outside the held-out fold only.

    At most about ``per_label`` texts of each label are learned from.  Null and empty texts score like a
    usual clean text; equal texts get equal scores.  Without both labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, ~held_out_fold(id_col, *fold), per_label, text_col, id_col)
    model = fit_in_one_task(sample, learn)
    return score_rows(docs, scorer(model), fold, threshold, text_col, keep, id_col)


def without_toxic(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_label: int = 2000,
                  threshold: float = TOXIC_FROM, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their own columns only.

    All labels may be learned from.  Without both labels nothing is known to be toxic, and all rows stay.
    """
    sample = labelled_sample(docs, labels, label_col, F.lit(True), per_label, text_col, id_col)
    model = fit_in_one_task(sample, learn)
    score = scorer(model)
    return rows_where(docs, lambda texts: score(texts) < threshold, text_col) if model["slope"] else docs


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
