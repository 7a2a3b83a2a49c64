"""Collocations: phrases whose words occur together far more often than their parts would suggest.

Counts of phrases are kept as streams, one row per language and phrase, its words named by 64-bit keys.  In
prefix order a phrase stands beside its first words, in suffix order beside its last ones.  So two sorted
streams merged in lockstep give every phrase the counts of its parts, and every part the count of its
most frequent extension; nothing is kept in hash tables.

Only frequent phrases can be collocations, and all parts of a frequent phrase are frequent.  So phrases of
one word are counted first, then those of two frequent words, then those of three whose two pairs are
frequent.  Tasks test that with a bitmap of fixed size.  A false yes in it costs a row more in a shuffle and
changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written
from .textarrays import Texts, lower_ascii, mix, runs, text_slices

NO_LANGUAGE = "und"
BITMAP_BITS = 27  # 16 MB
SLICE_BYTES = 1 << 21
_U64 = np.uint64
_MARKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD = (~_MARKS & ~np.isin(np.arange(256), list(b" \t"))).astype(np.uint8)


# -- words and phrases of a slice of texts --------------------------------------------------------

@dataclass
class KeyedWords:
    """Words in order: byte ranges, 64-bit keys, and the piece of text (between marks) that each stands in."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray


def keyed_words(texts: Texts, seed: int) -> KeyedWords:
    """Lower-cased words with their keys: differences of one running polynomial hash, divided by their first power."""
    texts = Texts(lower_ascii(texts.data), texts.offsets, texts.first)
    found = runs(texts, _IS_WORD[texts.data])
    base = 0x9E3779B97F4A7C15 + 2 * seed
    powers, inverses = (_powers(b, len(texts.data) + 1) for b in (base, pow(base, -1, 1 << 64)))
    total = np.concatenate([np.zeros(1, _U64), np.cumsum((texts.data.astype(_U64) + _U64(1)) * powers[:-1])])
    keys = mix((total[found.ends] - total[found.starts]) * inverses[found.starts])
    owner = found.texts()
    marks = np.concatenate([[0], np.cumsum(_MARKS[texts.data])])
    return KeyedWords(found.starts, found.ends, keys, marks[found.starts] + owner, owner)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & 0xFFFFFFFFFFFFFFFF, _U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def phrase_keys(*words: np.ndarray) -> np.ndarray:
    """One key for the phrase of some words' keys; a single word keeps its own."""
    keys = words[0]
    for more in words[1:]:
        keys = mix(keys * _U64(0xD6E8FEB86659FD93) + more)
    return keys


@dataclass
class Bitmap:
    """A set of keys that may also say yes to others; its size is fixed."""

    cells: np.ndarray

    @staticmethod
    def place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each key and its bit there."""
        at = keys >> _U64(64 - BITMAP_BITS)
        return (at >> _U64(6)).astype(np.int64), _U64(1) << (at & _U64(63))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cell, bit = self.place(keys)
        return (self.cells[cell] & bit) != 0


def count_phrases(words: KeyedWords, languages: np.ndarray, size: int, parts: Bitmap | None) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct phrase of ``size`` words first stands (its first word's number), and how often it occurs.

    Phrases count by language of their text.  With ``parts``, both phrases of one word less must be there.
    """
    at = np.arange(max(0, len(words.keys) - size + 1))
    at = at[words.pieces[at] == words.pieces[at + size - 1]]
    if parts is not None and len(at):
        last = len(words.keys) - size + 2
        frequent = parts.may_hold(phrase_keys(*(words.keys[k:last + k] for k in range(size - 1))))
        at = at[frequent[at] & frequent[at + 1]]
    _, number = np.unique(words.keys, return_inverse=True)
    phrase = languages[words.texts[at]]
    for k in range(size):
        _, phrase = np.unique(phrase * (len(number) + 1) + number[at + k], return_inverse=True)
    _, first, n = np.unique(phrase, return_index=True, return_counts=True)
    return at[first], n


# -- count streams --------------------------------------------------------------------------------

def _count_stream(docs: DataFrame, size: int, parts: Bitmap | None, seed: int) -> DataFrame:
    """Counts of all phrases of ``size`` words: lang, k0, k1, ..., n; for single words also the word."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(parts)
    keys = [f"k{i}" for i in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = shared.value
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                languages = codes.indices.to_numpy()[texts.first:texts.first + len(texts)].astype(np.int64)
                words = keyed_words(texts, seed)
                at, n = count_phrases(words, languages, size, parts)
                columns = [codes.dictionary.take(pa.array(languages[words.texts[at]])),
                           *(pa.array(words.keys[at + k].view(np.int64)) for k in range(size)), pa.array(n)]
                if size == 1:
                    columns.append(_word_texts(texts, words, at))
                yield pa.record_batch(columns, names=["lang", *keys, "n", *(["word"] if size == 1 else [])])

    named = ["lang", *keys, *(["word"] if size == 1 else [])]
    schema = ", ".join(["lang string", *(f"{k} long" for k in keys), "n long", *(["word string"] if size == 1 else [])])
    return docs.mapInArrow(count, schema).groupBy(*named).agg(F.sum("n").alias("n"))


def _word_texts(texts: Texts, words: KeyedWords, at: np.ndarray) -> pa.Array:
    starts, lengths = words.starts[at], (words.ends - words.starts)[at]
    ends = np.cumsum(lengths)
    data = lower_ascii(texts.data)[np.repeat(starts - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _bitmap(phrases: DataFrame, size: int) -> Bitmap:
    """A bitmap of phrases, gathered cell by cell: as many rows as it has cells, at most."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, bit = Bitmap.place(phrase_keys(*(c.to_numpy().view(_U64) for c in batch.columns)))
            yield pa.record_batch([pa.array(cell), pa.array(bit.view(np.int64))], names=["cell", "bits"])

    rows = (phrases.select(*(f"k{i}" for i in range(size))).mapInArrow(place, "cell long, bits long")
                   .groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow())
    cells = np.zeros(1 << (BITMAP_BITS - 6), _U64)
    cells[rows["cell"].to_numpy()] = rows["bits"].to_numpy().view(_U64)
    return Bitmap(cells)


def _word_counts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Counts of all words, and a seed for which no two words have one key."""
    seed = 0
    while True:
        words = written(_count_stream(docs, 1, None, seed), "word-counts")
        other = F.xxhash64("word")
        if words.groupBy("k0").agg((F.min(other) != F.max(other)).alias("clash")).filter("clash").isEmpty():
            return words, seed
        seed += 1


def _merged(stream: DataFrame, counts: DataFrame, **names: str) -> DataFrame:
    """Join counts to a stream by language and keys, both sorted and read side by side.

    ``names`` says what each column of ``counts`` is called in the stream; keys that the stream has are matched.
    """
    renamed = counts.select("lang", *(F.col(old).alias(new) for old, new in names.items()))
    return stream.join(renamed.hint("merge"), ["lang", *(n for n in names.values() if n in stream.columns)])


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a a / (left right)), in numbers of up to 38 digits."""
    wide = [f"CAST({c} AS DECIMAL(19, 0))" for c in (a, a, left, right)]
    return F.expr(f"({wide[0]} * {wide[1]} * 1000000) div ({wide[2]} * {wide[3]})")


def mine_collocations(docs: DataFrame, min_count: int = 10, per_language: int = 2000, covered_percent: int = 50,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The best phrases of two or three words of each language.

    Texts are lower-cased (A-Z) and cut at marks (``.,;:!?`` and line ends) into pieces, these at spaces and
    tabs into words.  A phrase with a occurrences, at least ``min_count``, is cut in two parts with l and r
    occurrences; its score is floor(1,000,000 a a / (l r)), the lowest of its cuts (the first of equal ones).
    A pair inside a frequent phrase of three words with ``covered_percent`` of its occurrences or more is left
    out.  Columns: lang, rank (by score, a, then phrase), phrase, a, l, r, n (words of the language), score.

    Null languages count as ``und``, null texts as empty.  Repeated rows count each time, other columns are
    ignored, an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col(text_col).alias("text"))
    frequent = F.col("n") >= min_count
    all_words, seed = _word_counts(docs)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = all_words.filter(frequent)
    pairs = written(_count_stream(docs, 2, _bitmap(words, 1), seed).filter(frequent), "pair-counts")
    triples = written(_count_stream(docs, 3, _bitmap(pairs, 2), seed).filter(frequent), "triple-counts")

    # Prefix order joins what a phrase begins with, suffix order what it ends with.
    of_two = _merged(pairs.withColumnRenamed("n", "a"), words, k0="k0", n="l", word="w0")
    of_two = _merged(of_two, words, k0="k1", n="r", word="w1")
    extended = (triples.groupBy("lang", "k0", "k1").agg(F.max("n").alias("longer"))
                .unionByName(triples.groupBy("lang", F.col("k1").alias("k0"), F.col("k2").alias("k1"))
                                    .agg(F.max("n").alias("longer")))
                .groupBy("lang", "k0", "k1").agg(F.max("longer").alias("longer")))
    of_two = (of_two.join(extended.hint("merge"), ["lang", "k0", "k1"], "left")
                    .filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
                    .select("lang", F.concat_ws(" ", "w0", "w1").alias("phrase"), "a", "l", "r",
                            _score("a", "l", "r").alias("score")))
    of_three = _merged(triples.withColumnRenamed("n", "a"), pairs, k0="k0", k1="k1", n="l2")
    of_three = _merged(of_three, words, k0="k0", n="l1", word="w0")
    of_three = _merged(of_three, pairs, k0="k1", k1="k2", n="r1")
    of_three = _merged(of_three, words, k0="k2", n="r2", word="w2")
    of_three = _merged(of_three, words, k0="k1", word="w1")
    cuts = [F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                     F.col(f"r{k}").alias("r")) for k in (1, 2)]
    of_three = (of_three.withColumn("cut", F.least(*cuts))
                        .select("lang", F.concat_ws(" ", "w0", "w1", "w2").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The rank within one share of the phrases first: no task sorts all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = (of_two.unionByName(of_three).withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= per_language)
                  .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
                  .filter(F.col("rank") <= per_language))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of every language of the documents."""
    return mine_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
