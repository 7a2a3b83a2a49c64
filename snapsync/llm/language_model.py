"""Scoring whole documents with a recurrent language model trained on the corpus.

1. Count every word of the training documents.  The counts give the base score, the model's vocabulary
   and the shares of rare words.
2. Train by turns: each task goes through its share of the documents, starting from the same weights, and
   the tasks' weights are averaged.  Turns take growing shares, and together every training document once.
3. Score: each document from its first to its last token.  Counts of frequent words travel with the
   tasks; rare words, few in any text, are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_root
from . import recurrent as model
from .labelled import held_out_fold
from .textarrays import Texts, lower_ascii, span_hashes, sum_by_text, text_slices, words

FREQUENT = 1 << 18  # most words whose counts travel with the tasks
PLACE_BITS = 19  # highest bits of a hash by which frequent words are found
TURNS = (0.03, 0.2, 1.0)  # upper ends of the shares of documents
BLOCK = 2048  # weights are averaged in blocks of so many


def word_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every word (lower-cased), and the bounds of each text's words."""
    data = lower_ascii(texts.data)
    found = words(texts)
    last = data[found.ends - 1].astype(np.int64)
    before = np.where(found.ends - found.starts > 1, data[found.ends - 2], 0)
    return span_hashes(data, found.starts, found.ends).view(np.int64), (last * 7 + before) % model.N_ENDINGS, found.bounds


def count_words(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Per distinct word: its hash, ending class, and count in training documents and in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(0), 1 << 23):
                hashes, endings, bounds = word_codes(texts)
                mine = np.repeat(train[texts.first:texts.first + len(texts)], np.diff(bounds))
                distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
                yield pa.record_batch([pa.array(distinct), pa.array(endings[first].astype(np.int8)),
                                       pa.array(np.bincount(back, mine, len(distinct)).astype(np.int64)),
                                       pa.array(np.bincount(back, minlength=len(distinct)))],
                                      names=["word", "ending", "n", "n_all"])

    return (docs.select(F.col(text_col).alias("text"), training.alias("training"))
                .mapInArrow(count, "word long, ending byte, n long, n_all long")
                .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"), F.sum("n_all").alias("n_all")))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in order of their hash, with token id and training count, and corpus totals."""

    words: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    n_tokens: int  # training tokens, ends included
    n_distinct: int
    n_ends: int
    by_id: np.ndarray  # training tokens of each id
    rare_shares: np.ndarray  # log10 of what one count is worth inside each ending class

    @cached_property
    def first_places(self) -> np.ndarray:
        """Where the words with each value of their hash's highest bits begin."""
        return np.searchsorted(self.words, np.arange(-1 << PLACE_BITS - 1, 1 << PLACE_BITS - 1) << 64 - PLACE_BITS).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among the frequent ones, or their number where it is not one of them."""
        n = len(self.words)
        at = self.first_places[(hashes >> 64 - PLACE_BITS) + (1 << PLACE_BITS - 1)]
        ordered = np.append(self.words, np.iinfo(np.int64).max)
        found = ordered[at]
        behind = np.flatnonzero(found < hashes)
        while len(behind):  # hashes are spread evenly, so few words share their highest bits
            at[behind] += 1
            found[behind] = ordered[at[behind]]
            behind = behind[found[behind] < hashes[behind]]
        at[found != hashes] = n
        return at

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all tokens with an end after each text, their bounds, counts (-1: not frequent) and hashes."""
        ids, bounds, counts, hashes = [], [np.zeros(1, np.int64)], [], []
        known_ids, known_counts = np.append(self.ids, -1), np.append(self.counts, -1)
        for texts in text_slices(column):
            found, endings, word_bounds = word_codes(texts)
            at = self.find(found)
            own = known_ids[at]
            after = word_bounds[1:] + np.arange(1, len(texts) + 1)
            is_word = np.ones(after[-1], bool)
            is_word[after - 1] = False
            for parts, values, end in ((ids, np.where(own >= 0, own, model.N_COMMON + endings), 0),
                                       (counts, known_counts[at], self.n_ends), (hashes, found, 0)):
                tokens = np.full(len(is_word), end, np.int64)
                tokens[is_word] = values
                parts.append(tokens)
            bounds.append(after + bounds[-1][-1])
        empty = np.zeros(0, np.int64)
        return tuple(np.concatenate(x or [empty]) for x in (ids, bounds, counts, hashes))


def read_vocabulary(counts: DataFrame, n_ends: int) -> Vocabulary:
    """Pick the frequent words (at most ``FREQUENT``) and sum up the counts of all others."""
    level = F.floor(F.log2("n_all") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("level")).collect()
    room, least = FREQUENT, None
    for r in levels:  # a few hundred rows
        room -= r.n
        if room < 0:
            break
        least = r.level
    found = counts.filter(level >= least if least is not None else F.lit(False)).toArrow().sort_by("word")
    hashes, endings, n = (found[c].to_numpy().astype(np.int64) for c in ("word", "ending", "n"))
    rest = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.sum((F.col("n") > 0).cast("long")).alias("v")).collect()
    total, distinct = (np.zeros(model.N_ENDINGS, np.int64) for _ in range(2))
    for r in rest:
        total[r.ending], distinct[r.ending] = r.n, r.v
    n_words, n_distinct = int(total.sum()), int(distinct.sum())
    common = np.lexsort((hashes, -n))[:model.N_COMMON - 1]  # id 0 is the end
    common = common[n[common] > 0]
    ids = np.full(len(hashes), -1)
    ids[common] = np.arange(1, len(common) + 1)
    np.subtract.at(total, endings[common], n[common])
    np.subtract.at(distinct, endings[common], 1)
    by_id = np.zeros(model.START, np.int64)
    by_id[0] = n_ends
    by_id[1:len(common) + 1] = n[common]
    by_id[model.N_COMMON:] = total
    return Vocabulary(hashes, ids, n, n_words + n_ends, n_distinct + (n_ends > 0), n_ends, by_id,
                      -np.log10(total + distinct + 1))


def train(docs: DataFrame, training: Column, vocabulary: Vocabulary, work_dir: str, text_col: str = "text",
          id_col: str = "doc_id", tokens_per_task: int = 4_000_000) -> model.Weights:
    """Weights learned from every training document once."""
    spark = docs.sparkSession
    weights = model.initial_weights(vocabulary.by_id)
    draw = F.pmod(F.xxhash64(id_col, F.lit("turn")), F.lit(1_000_000)) / 1e6
    tasks = max(spark.sparkContext.defaultParallelism, vocabulary.n_tokens // tokens_per_task)
    after = 0.0
    for turn, upto in enumerate(TURNS):
        start = model.flatten(weights)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            trainer = model.Trainer(model.unflatten(start))
            for batch in batches:
                ids, bounds, _, _ = vocabulary.encode(batch.column(0))
                if len(ids):
                    trainer.learn(ids, bounds)
            if trainer.tokens:
                values = model.flatten(trainer.weights)
                blocks = [values[i:i + BLOCK] for i in range(0, len(values), BLOCK)]
                yield pa.record_batch([pa.array(np.arange(len(blocks))), pa.array([trainer.tokens] * len(blocks), pa.int64()),
                                       pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "n", "weights"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for block, n, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    known = sums.setdefault(block, [0, 0.0])
                    known[0] += n
                    known[1] = known[1] + n * np.frombuffer(part, np.float32).astype(float)
            yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([n for n, _ in sums.values()], pa.int64()),
                                   pa.array([(s / n).astype(np.float32).tobytes() for n, s in sums.values()], pa.binary())],
                                  names=["block", "n", "weights"])

        schema, path = "block long, n long, weights binary", f"{work_dir}/weights-{turn}"
        (docs.filter(training & (draw >= after) & (draw < upto)).select(F.col(text_col).alias("text"))
             .coalesce(tasks).mapInArrow(learn, schema)
             .repartition("block").sortWithinPartitions("block", "n").mapInArrow(average, schema).write.parquet(path))
        found = sorted(spark.read.schema(schema).parquet(path).collect())  # the weights, a few hundred kB
        if found:
            weights = model.unflatten(np.frombuffer(b"".join(r.weights for r in found), np.float32))
        after = upto
    return weights


def score_documents(docs: DataFrame, fold: tuple[int, int] = (7, 2), text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """Log10-probability of every whole text under the recurrent model and under word counts alone.

    The model learns from documents outside the held-out ``fold``.  Tokens are lower-cased words and one end
    for each text; null and empty texts are an end alone.  ``n_known`` tokens occur in the ``train_tokens``
    training tokens.  Repeated rows are scored row by row; an empty table gives no rows; other columns are
    ignored.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "language-model")
    held_out = held_out_fold(id_col, *fold)
    count_words(docs, ~held_out, text_col).write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")
    vocabulary = read_vocabulary(counts, docs.filter(~held_out).count())
    weights = train(docs, ~held_out, vocabulary, root, text_col, id_col)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, bounds, n, hashes = vocabulary.encode(batch.column(1))
            logs = model.log_probabilities(weights, ids, bounds) / np.log(10)
            ending = ids >= model.N_COMMON
            logs[ending] += vocabulary.rare_shares[ids[ending] - model.N_COMMON]
            counted = np.log10(np.maximum(n, 0) + 1)
            logs[ending] += counted[ending]
            rare = n < 0
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[bounds].astype(np.int32)),
                                             pa.array(hashes[rare]))
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(row + np.arange(batch.num_rows)), pa.array(np.diff(bounds)),
                 pa.array(sum_by_text((n > 0).astype(np.int64), bounds)), pa.array(sum_by_text(counted, bounds)),
                 pa.array(sum_by_text(logs, bounds)), lists],
                names=["id", "held_out", "row", "n_tokens", "n_known", "counted", "score", "rare"])
            row += batch.num_rows

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
         .mapInArrow(score, f"id {id_type}, held_out boolean, row long, n_tokens long, n_known long, counted double, "
                            "score double, rare array<long>").write.parquet(f"{root}/scored"))
    scored = spark.read.parquet(f"{root}/scored")
    # Words outside the vocabulary are rare everywhere, so no key of this join is large.
    found = (scored.select("row", F.explode("rare").alias("word")).join(counts.filter("n > 0").select("word", "n"), "word")
                   .groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    base = F.lit(float(np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)))
    return scored.drop("rare").join(found, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * base).alias("base_score"), (F.col("score") + more).alias("score"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learned from six of seven documents."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
