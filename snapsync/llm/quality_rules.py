"""Rule-based quality filter: counts per text and divergence from language references.

Every text gets plain counts (words, symbols, repeated lines, repeated passages).  Its histogram of
character classes and its histogram of common words are then compared with those of its language in
the corpus by Jensen-Shannon distance; a text far from its language is rejected.  Histograms of
few characters or words say little, so each comparison needs a minimum length.

The references are counted over the documents that pass the plain counts: per language, character
classes and the most frequent words.  They are a few hundred numbers per language, whatever the size of
the corpus.  A language of few documents gets none, as its documents would be compared with themselves.
Their words cannot be judged then, but noise can: their shares of digits, marks and symbols are compared
with those of the nearest reference, whatever the script.  Texts that name no language are compared with
the nearest reference in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written
from .rows import rows_where
from .textarrays import Texts, Words, is_space, mix, runs, span_hashes, sum_by_text, text_slices, window_hashes, words

SYMBOLS = b"#*$%&|<>"
# Character classes: lower case, upper case, digit, white space, sentence marks, other ASCII, beyond ASCII.
N_CLASSES = 7
# The same without regard to script: letters and white space, digits, sentence marks, other ASCII.
_ANY_SCRIPT = np.eye(4, dtype=np.int64)[[0, 0, 1, 0, 2, 3, 0]]
NO_LANGUAGE, RARE_LANGUAGE = -1, -2  # in place of a reference's number
_CLASS = np.full(256, 5, np.int64)
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[list(b".,;:'\"-()")] = 4
_CLASS[192:] = 6  # the first byte of a longer character
_CLASS[128:192] = N_CLASSES  # its other bytes are not counted


@dataclass(frozen=True)
class Limits:
    """When a text is rejected; distances are between 0 (equal) and 1 (disjoint)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.28
    min_class_chars: int = 200
    max_word_distance: float = 0.53
    min_word_count: int = 60
    min_language_docs: int = 20  # documents that pass the counts, for a language to get a reference


def class_histograms(texts: Texts) -> np.ndarray:
    """Characters of each class, a row per text."""
    n = len(texts)
    rows = np.repeat(np.arange(n) * (N_CLASSES + 1), np.diff(texts.offsets))
    return np.bincount(rows + _CLASS[texts.data], minlength=n * (N_CLASSES + 1)).reshape(n, -1)[:, :N_CLASSES]


def repeated(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur again in their own text, and which have an equal one before them there."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    keys = hashes ^ mix(owner + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_of = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_of[order[1:]] = same
    any_of[order[:-1]] |= same
    return any_of, later


def repeat_words(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> np.ndarray:
    """Per text, the words in windows of ``size`` words that occur twice or more."""
    windows, window_bounds = window_hashes(hashes, bounds, size)
    if not len(windows):
        return np.zeros(len(bounds) - 1, np.int64)
    twice, _ = repeated(windows, window_bounds)
    counts = np.diff(window_bounds)
    first = (np.repeat(bounds[:-1] - window_bounds[:-1], counts) + np.arange(len(windows)))[twice]
    covered = np.zeros(len(hashes) + size + 1, np.int64)
    covered[first] += 1
    covered[first + size] -= 1  # windows start at different words, so no index repeats
    return sum_by_text((np.cumsum(covered)[:len(hashes)] > 0).astype(np.int64), bounds)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = runs(texts, (texts.data != 10).view(np.uint8))
    seen = np.concatenate([[0], np.cumsum(~is_space(texts.data))])
    has_word = seen[lines.ends] > seen[lines.starts]
    owner = lines.texts()[has_word]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    _, later = repeated(span_hashes(texts.data, lines.starts[has_word], lines.ends[has_word]), bounds)
    return sum_by_text(later.astype(np.int64), bounds)


def plain_counts(found: Words, hashes: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words in repeated passages, and whether it has too many of them or too few words."""
    n_repeat = repeat_words(hashes, found.bounds)
    return n_repeat, (found.counts < limits.min_words) | (100 * n_repeat > limits.max_repeat_percent * found.counts)


def distances(counts: np.ndarray, references: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of counts to reference number ``own``.

    Rows with a negative number get the distance to the nearest reference.
    """
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    nearest = np.ones(len(p))

    def entropy(x):
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    for k, q in enumerate(references):
        rows = np.flatnonzero((own == k) | (own < 0))
        divergence = entropy((p[rows] + q) / 2) - (entropy(p[rows]) + entropy(q)) / 2
        nearest[rows] = np.minimum(nearest[rows], np.sqrt(np.clip(divergence, 0, 1)))
    return nearest


@dataclass(frozen=True)
class References:
    """Per language, the shares of character classes and of common words (last column: all others)."""

    languages: list
    classes: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray

    def numbers(self, languages: pa.Array) -> np.ndarray:
        """The number of each language's reference, or why there is none."""
        languages = languages.cast(pa.string())
        found = pc.index_in(languages, pa.array(self.languages, pa.string())).fill_null(RARE_LANGUAGE)
        return np.where(languages.is_null(), NO_LANGUAGE, found)


def word_distances(found: Words, hashes: np.ndarray, references: References, own: np.ndarray) -> np.ndarray:
    """Like ``distances`` for the words of some texts, all words that are not common taken as one.

    A word that a text lacks adds half its share in the reference.  So only the words that a text has are
    looked at, however many languages there are.
    """
    vocabulary, width = references.vocabulary, len(references.vocabulary) + 1
    column = np.full(len(hashes), width - 1)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        column = np.where(vocabulary[at] == hashes, at, width - 1)
    pairs, n = np.unique(found.texts() * width + column, return_counts=True)
    text, column = np.divmod(pairs, width)
    p = n / found.counts[text]

    def to(texts: np.ndarray, reference: np.ndarray | int) -> np.ndarray:
        """Distances of the texts for which ``texts`` is true to the reference of that number (each its own)."""
        here = texts[text]
        t, q = text[here], references.words[reference[text[here]] if isinstance(reference, np.ndarray) else reference, column[here]]
        both = (p[here] + q) / 2
        excess = p[here] * np.log2(p[here] / both) + q * np.log2(np.where(q > 0, q, 1) / np.where(q > 0, both, 1)) - q
        return np.sqrt(np.clip((np.bincount(t, excess, len(texts)) + 1) / 2, 0, 1))[texts]

    nearest = np.ones(len(own))
    if references.languages:
        nearest[own >= 0] = to(own >= 0, own)
    for k in range(len(references.languages) if (own < 0).any() else 0):
        nearest[own < 0] = np.minimum(nearest[own < 0], to(own < 0, k))
    return nearest


def learn_references(docs: DataFrame, limits: Limits = Limits(), common_words: int = 100, text_col: str = "text",
                     lang_col: str = "lang") -> References:
    """Count character classes and words per language, over the documents that pass the plain counts.

    Languages with fewer than ``limits.min_language_docs`` of them get no reference, and documents
    without a language count for none.  Each task sums its own part first, so the shuffle
    carries one row per task, language and distinct word, however often the word occurs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            language, parts = codes.indices.to_numpy(), {}
            for texts in text_slices(batch.column(1)):
                own = language[texts.first:texts.first + len(texts)]
                found = words(texts)
                hashes = span_hashes(texts.data, found.starts, found.ends)
                passed = ~plain_counts(found, hashes, limits)[1]
                of_word = np.repeat(np.where(passed, own, -1), found.counts)
                classes = class_histograms(texts)
                for k in np.unique(own[passed]):
                    mine = passed & (own == k)
                    # After the classes, the number of documents.
                    fixed = np.append(classes[mine].sum(axis=0), mine.sum())
                    parts.setdefault(int(k), []).append((fixed, *np.unique(hashes[of_word == k], return_counts=True)))
            # The slices of a batch are added up before they leave the task.
            for k, found in parts.items():
                fixed, keys, n = zip(*found)
                keys, place = np.unique(np.concatenate(keys), return_inverse=True)
                n = np.bincount(place, np.concatenate(n), len(keys)).astype(np.int64)
                keys = np.concatenate([np.arange(N_CLASSES + 1), keys.view(np.int64)])
                yield pa.record_batch([pa.array([codes.dictionary[k].as_py()] * len(keys), pa.string()),
                                       pa.array(np.arange(len(keys)) > N_CLASSES), pa.array(keys),
                                       pa.array(np.concatenate([sum(fixed), n]))],
                                      names=["lang", "is_word", "item", "n"])

    rows = docs.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"),
                                                           F.col(text_col).alias("text"))
    # Written, as the ranking and the totals both read it: the texts are counted once.
    counts = written(rows.mapInArrow(count, "lang string, is_word boolean, item long, n long")
                         .groupBy("lang", "is_word", "item").agg(F.sum("n").alias("n")), "reference-counts")
    n_docs = ~F.col("is_word") & (F.col("item") == N_CLASSES)
    common = counts.filter(n_docs & (F.col("n") >= limits.min_language_docs)).select("lang")
    counts = counts.filter(~n_docs).join(F.broadcast(common), "lang", "left_semi")
    # The rank within one hash bucket first: no task sorts all words of a language.
    part = Window.partitionBy("lang", "is_word", F.pmod("item", F.lit(64))).orderBy(F.desc("n"), "item")
    whole = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "item")
    top = (counts.withColumn("total", F.lit(0).cast("long")).withColumn("r", F.row_number().over(part))
                 .filter(F.col("r") <= common_words).withColumn("r", F.row_number().over(whole))
                 .filter(F.col("r") <= common_words).select("lang", "is_word", "item", "n"))
    totals = counts.filter("is_word").groupBy("lang").agg(F.sum("n").alias("n")).select(
        "lang", F.lit(None).cast("boolean").alias("is_word"), F.lit(None).cast("long").alias("item"), "n")
    found = top.unionByName(totals).collect()  # common_words + N_CLASSES + 1 rows per language
    languages = sorted({r.lang for r in found})
    vocabulary = np.unique(np.array([r.item for r in found if r.is_word], np.int64).view(np.uint64))
    classes = np.zeros((len(languages), N_CLASSES))
    shares = np.zeros((len(languages), len(vocabulary) + 1))
    for r in found:
        k = languages.index(r.lang)
        if r.is_word is None:
            shares[k, -1] += r.n
        elif r.is_word:
            shares[k, np.searchsorted(vocabulary, np.array([r.item]).view(np.uint64)[0])] = r.n
            shares[k, -1] -= r.n
        else:
            classes[k, r.item] = r.n
    return References(languages, classes / np.maximum(classes.sum(axis=1, keepdims=True), 1), vocabulary,
                      shares / np.maximum(shares.sum(axis=1, keepdims=True), 1))


def measure(texts: Texts, own: np.ndarray, references: References, limits: Limits) -> dict[str, np.ndarray]:
    """All counts, distances and verdicts of some texts; ``own`` are the numbers of their references."""
    found = words(texts)
    hashes = span_hashes(texts.data, found.starts, found.ends)
    n = found.counts
    classes = class_histograms(texts)
    space = classes[:, 3]
    symbol = np.isin(texts.data, np.frombuffer(SYMBOLS, np.uint8))
    n_repeat, failed = plain_counts(found, hashes, limits)
    rare = own == RARE_LANGUAGE
    class_distance = distances(classes, references.classes, own)
    class_distance[rare] = distances(classes[rare] @ _ANY_SCRIPT, references.classes @ _ANY_SCRIPT, own[rare])
    word_distance = word_distances(found, hashes, references, own)
    known = len(references.languages) > 0
    far = known & (((class_distance > limits.max_class_distance) & (classes.sum(axis=1) >= limits.min_class_chars))
                   | ((word_distance > limits.max_word_distance) & (n >= limits.min_word_count) & ~rare))
    return {"n_words": n, "word_chars": classes.sum(axis=1) - space,
            "n_symbols": sum_by_text(symbol.astype(np.int64), texts.offsets),
            "n_dup_lines": duplicate_lines(texts), "n_repeat_words": n_repeat, "base_failed": failed,
            "kept": ~failed & ~far, "class_distance": class_distance, "word_distance": word_distance}


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, class_distance double, word_distance double")


def judge(docs: DataFrame, limits: Limits = Limits(), common_words: int = 100, text_col: str = "text",
          keep: tuple[str, ...] = ("doc_id",), lang_col: str = "lang") -> DataFrame:
    """Judge every row of ``docs``: the columns ``keep``, then counts, distances and ``kept``.

    Null and empty texts have no words and fail.  Repeated rows are judged alike.  Where no language has
    documents enough there is no reference, and only the counts decide.  An empty table gives no rows.
    """
    references = learn_references(docs, limits, common_words, text_col, lang_col)
    kept_schema = ", ".join(f"k{i} {docs.select(c).schema[0].dataType.simpleString()}" for i, c in enumerate(keep))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = references.numbers(batch.column(1))
            for texts in text_slices(batch.column(0)):
                found = measure(texts, numbers[texts.first:texts.first + len(texts)], references, limits)
                kept = batch.slice(texts.first, len(texts)).columns[2:]
                yield pa.record_batch([*kept, *map(pa.array, found.values())],
                                      names=[*(f"k{i}" for i in range(len(keep))), *found])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                       *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)])
    out = rows.mapInArrow(run, f"{kept_schema}, {MEASURES}")
    return out.withColumnsRenamed({f"k{i}": c for i, c in enumerate(keep)})


def without_poor(docs: DataFrame, limits: Limits = Limits(), common_words: int = 100, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns only."""
    references = learn_references(docs, limits, common_words, text_col, lang_col)

    def good(column: pa.Array, languages: pa.Array) -> np.ndarray:
        own = references.numbers(languages)
        return np.concatenate([np.zeros(0, bool), *(measure(t, own[t.first:t.first + len(t)], references, limits)["kept"]
                                                    for t in text_slices(column))])

    return rows_where(docs, good, text_col, lang_col)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of every document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
