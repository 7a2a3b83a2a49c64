"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers spell a text in the same bytes, but cut it in different places.  Tokens that overlap
belong together, and so does everything that such overlaps connect: these groups begin and end where
both tokenizers cut.  They are found by pointer jumping.  Every token points to the farthest token that
it overlaps; replacing each pointer by the pointer of its target doubles the distance covered, until all
tokens of a group point to the group's last one.

Neither tokenizer lets a token cross a single space between two visible characters, so a task aligns each
distinct string between such spaces once and adds up the results by document.  How often two ids are
linked is counted over all documents first.  The most frequent pairs, a bounded number, then go to every
task; links of all other pairs are looked up by a join.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .textarrays import sum_by_text

# A space between two visible characters, and a space that stands otherwise.
_CUT = re.compile(r" (?<=\S )(?=\S)")
_OTHER_SPACE = re.compile(r" (?:(?!\S)|(?<!\S ))")
SLICE_CHARS = 4_000_000  # texts aligned at once; a longer text stands alone
KEPT_STRINGS = 500_000  # past it a task aligns its strings anew
# How byte-level tokenizers cut texts before merging bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# -- the two tokenizers ---------------------------------------------------------------------------

def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level tokenizers write for bytes: printable ones as they are, others from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceModel:
    """A sentencepiece model: ids of strings after a space, which the model adds itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelling = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]

    def encode(self, strings: list[str]) -> list[list[int]]:
        return self.model.encode(strings, num_threads=1)


class ByteLevelModel:
    """A byte-level BPE tokenizer file: ids of strings after a space; special tokens are plain text.

    The file's merges are handed to a faster implementation of the same algorithm, which ranks tokens by merge.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        to_byte = byte_alphabet()
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        tokens = list(dict.fromkeys([*to_byte, *merged]))
        in_order = [bytes(map(to_byte.__getitem__, t)) for t in tokens]
        self.ids = [model["vocab"][t] for t in tokens]
        self.spelling = [b""] * (max(model["vocab"].values()) + 1)
        for i, token in zip(self.ids, in_order, strict=True):
            self.spelling[i] = token
        self.model = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, special_tokens={},
                                       mergeable_ranks={t: rank for rank, t in enumerate(in_order)})

    def encode(self, strings: list[str]) -> list[list[int]]:
        ids = self.ids
        return [[ids[rank] for rank in self.model.encode_ordinary(" " + s)] for s in strings]


class Side:
    """One tokenizer with the bytes of every id."""

    def __init__(self, model: PieceModel | ByteLevelModel):
        self.model = model
        self.spelling = pa.array(model.spelling, pa.large_binary())
        self.lengths = np.array([len(s) for s in model.spelling])

    def encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings, and how many each has."""
        found = self.model.encode(strings)
        return (np.fromiter(chain.from_iterable(found), np.int64), np.fromiter(map(len, found), np.int64, len(found)))

    def spells(self, ids: np.ndarray, counts: np.ndarray, expected: list[bytes]) -> np.ndarray:
        """Whether the tokens of each string join to the expected bytes."""
        at, data = _joined(self.spelling, ids, _bounds(counts))
        data, at = memoryview(data).cast("B"), at.tolist()
        return np.fromiter((data[i:j] == e for i, j, e in zip(at, at[1:], expected)), bool, len(expected))


# -- alignment ------------------------------------------------------------------------------------

def _bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every range, one after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _joined(values: pa.Array, index: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Buffer]:
    """The picked byte strings as one buffer, and the offsets where the runs given by ``bounds`` begin and end."""
    if not len(index):
        return np.zeros(len(bounds), np.int64), pa.py_buffer(b"")
    _, offsets, data = values.take(pa.array(index)).buffers()
    return np.frombuffer(offsets, np.int64)[bounds], data


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every token, first those of A, then those of B: the number of the B token that ends its group.

    ``a_ends`` and ``b_ends`` are the rising byte offsets where tokens end; both sides cover the same bytes.
    """
    n_a = len(a_ends)
    # The farthest token that overlaps another one holds the other's last byte.
    to_b = n_a + np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    is_last = a_ends[to_a] == b_ends
    target = np.concatenate([to_b, np.where(is_last, n_a + np.arange(len(b_ends)), to_a)])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target - n_a
        target = farther


def _group_texts(ids: list[np.ndarray], groups: list[np.ndarray], names: pa.Array, n_ids: int,
                 counts: np.ndarray) -> pa.Array:
    """``a1,a2|b1;`` for every group, joined by string."""
    key = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
    order = np.argsort(key, kind="stable")
    ends_list = np.append(key[order][1:] != key[order][:-1], True)[:len(key)]
    name = 2 * np.concatenate([ids[0], ids[1] + n_ids])[order] + ends_list
    at, data = _joined(names, name, _bounds(counts))
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(at), data])


def _names(n_a: int, n_b: int) -> pa.Array:
    """Every id as text with the mark after it: a comma, or what ends the list."""
    return pa.array([f"{i}{mark}".encode() for n, last in ((n_a, "|"), (n_b, ";")) for i in range(n) for mark in (",", last)],
                    pa.large_binary())


def split_at_spaces(text: str | None) -> list[str]:
    """The strings between single spaces; tokens of a text after a space are those of these strings after a space."""
    if not text:
        return []
    return _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


class Numbers(dict):
    """Numbers distinct strings in the order in which they are first asked for."""

    def __missing__(self, s: str) -> int:
        self[s] = n = len(self)
        return n


class AlignedStrings:
    """Distinct strings, each aligned once, by number.

    ``values`` holds per string whether both tokenizers spell it exactly (else it has no tokens), its tokens,
    groups and links; ``groups`` its groups as text; ``links`` the linked ids, A id times 2 ** 32 plus B id, of
    string i at ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a, self.b = Side(ByteLevelModel(byte_level_path)), Side(PieceModel(piece_path))
        self.names = _names(len(self.a.lengths), len(self.b.lengths))
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbers()
        self.values = {k: np.zeros(0, np.int64) for k in ("spelled", "n_a", "n_b", "n_groups", "n_links")}
        self.groups = pa.array([], pa.large_binary())
        self.links = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.numbers)

    def number(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The strings of all texts by number, and the texts' bounds; new strings are aligned.

        A text with a string that one tokenizer does not spell exactly has no strings.
        """
        known = len(self)
        strings = [split_at_spaces(t) for t in texts]
        index = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(strings)), np.int64)
        self._align(list(islice(self.numbers, known, None)))
        counts = np.fromiter(map(len, strings), np.int64, len(strings))
        good = sum_by_text(1 - self.values["spelled"][index], _bounds(counts)) == 0
        return index[np.repeat(good, counts)], _bounds(counts * good)

    def _align(self, strings: list[str]) -> None:
        a, b = self.a, self.b
        expected = [b" " + s.encode() for s in strings]
        (ids_a, n_a), (ids_b, n_b) = a.encode(strings), b.encode(strings)
        spelled = a.spells(ids_a, n_a, expected) & b.spells(ids_b, n_b, expected)
        ids_a, ids_b = ids_a[np.repeat(spelled, n_a)], ids_b[np.repeat(spelled, n_b)]
        n_a, n_b = n_a * spelled, n_b * spelled
        a_ends, b_ends = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
        last = last_of_group(a_ends, b_ends)
        is_last = np.zeros(len(ids_b), np.int64)
        is_last[last] = 1
        group = (np.cumsum(is_last) - 1)[last]
        # Tokens of B that an A token overlaps: from the one with its first byte to the one with its last.
        first = np.searchsorted(b_ends, a_ends - a.lengths[ids_a], "right")
        n_links = np.searchsorted(b_ends, a_ends) - first + 1
        found = {"spelled": spelled, "n_a": n_a, "n_b": n_b, "n_groups": sum_by_text(is_last, _bounds(n_b)),
                 "n_links": sum_by_text(n_links, _bounds(n_a))}
        self.values = {k: np.concatenate([v, found[k].astype(np.int64)]) for k, v in self.values.items()}
        texts = _group_texts([ids_a, ids_b], [group[:len(ids_a)], group[len(ids_a):]], self.names, len(a.lengths), n_a + n_b)
        self.groups = pa.concat_arrays([self.groups, texts])
        self.links = np.concatenate([self.links, (np.repeat(ids_a, n_links) << 32) | ids_b[_ranges(first, n_links)]])
        self.bounds = _bounds(self.values["n_links"])


@lru_cache(maxsize=1)
def _aligned(byte_level_path: str, piece_path: str) -> AlignedStrings:
    """Strings that this worker process knows already; its next task goes on with them."""
    return AlignedStrings(byte_level_path, piece_path)


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str | None], pa.Array]]:
    """Texts (first column) in runs of ``SLICE_CHARS`` characters, a longer text alone, with their second column."""
    for batch in batches:
        texts, size, row = [], 0, 0
        for text in batch.column(0):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= SLICE_CHARS:
                yield texts, batch.column(1).slice(row, len(texts))
                texts, size, row = [], 0, row + len(texts)
        yield texts, batch.column(1).slice(row)


# -- tables ---------------------------------------------------------------------------------------

def linked_pairs(docs: DataFrame, byte_level_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """How many links hold each pair of ids over all documents, and whether none of its B id is held by more.

    Columns: pair (A id times 2 ** 32 plus B id), n, best.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _aligned(byte_level_path, piece_path)
        uses = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            n = np.repeat(np.append(uses, np.zeros(len(aligned) - len(uses), np.int64)), aligned.values["n_links"])
            links, n = aligned.links[n > 0], n[n > 0]
            order = np.argsort(links, kind="stable")
            pairs, first = np.unique(links[order], return_index=True)
            return pa.record_batch([pa.array(pairs), pa.array(np.add.reduceat(n[order], first) if len(n) else n)],
                                   names=["pair", "n"])

        for texts, _ in _runs_of_texts(batches):
            if len(aligned) > KEPT_STRINGS:
                yield counted()
                aligned.clear()
                uses = np.zeros(0, np.int64)
            more = np.bincount(aligned.number(texts)[0], minlength=len(aligned))
            more[:len(uses)] += uses
            uses = more
        yield counted()

    rows = docs.select(F.col(text_col).alias("text"), F.lit(None).alias("_")).mapInArrow(count, "pair long, n long")
    pairs = written(rows.groupBy("pair").agg(F.sum("n").alias("n")), "linked-pairs")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = pairs.groupBy(b_id.alias("b")).agg(F.max("n").alias("highest"))
    return written(pairs.join(highest, b_id == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best")),
                   "ranked-pairs")


class LookedUpLinks:
    """What the known pairs say about the links of aligned strings; links of other pairs are kept by name."""

    def __init__(self, aligned: AlignedStrings, pairs: np.ndarray, n: np.ndarray, best: np.ndarray):
        self.aligned, self.pairs, self.n, self.best = aligned, pairs, n, best
        self.values = {k: np.zeros(0, np.int64) for k in ("n_best", "count_sum", "n_others")}
        self.others = np.zeros(0, np.int64)

    def update(self) -> None:
        """Look up the strings that have come since the last call."""
        done = len(self.values["n_best"])
        links = self.aligned.links[self.aligned.bounds[done]:]
        bounds = self.aligned.bounds[done:] - self.aligned.bounds[done]
        at = np.searchsorted(self.pairs, links, "right") - 1
        known = self.pairs[at] == links
        found = {"n_best": self.best[at] * known, "count_sum": self.n[at] * known, "n_others": (~known).astype(np.int64)}
        self.values = {k: np.concatenate([v, sum_by_text(found[k], bounds)]) for k, v in self.values.items()}
        self.others = np.concatenate([self.others, links[~known]])

    def others_of(self, index: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Per text, its links of unknown pairs."""
        counts = self.values["n_others"]
        links = self.others[_ranges((np.cumsum(counts) - counts)[index], counts[index])]
        return pa.ListArray.from_arrays(pa.array(_bounds(sum_by_text(counts[index], bounds)), pa.int32()), pa.array(links))


def frequent_pairs(pairs: DataFrame, at_most: int) -> pa.Table:
    """The most frequent pairs, as many as fit in ``at_most`` when taken by powers of two, ordered by pair."""
    digits = F.length(F.bin("n"))
    taken, least = 0, 64
    for row in sorted(pairs.groupBy(digits.alias("digits")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > at_most:
            break
        least = row.digits
    return pairs.filter(digits >= least).toArrow().sort_by("pair")


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, text_col: str = "text", id_col: str = "doc_id",
                 known_pairs: int = 1 << 20) -> DataFrame:
    """Per row of ``docs``, how its tokens under a byte-level tokenizer (A) and a sentencepiece model (B) align.

    Columns: the id; n_a and n_b tokens, n_groups, n_links (pairs of overlapping tokens); n_best, the links
    whose pair of ids is the most frequent of its B id; count_sum, the frequencies of all links' pairs;
    groups_sha256 over the groups' ids (``a1,a2|b1;a3|b2,b3``).

    A text is tokenized as if after a space; strings of special tokens are plain text.  Null and empty texts,
    and those that a tokenizer does not spell byte by byte, have no tokens: zeros and an empty digest.
    Repeated rows are aligned and counted row by row, other columns are ignored, an empty table gives no rows.
    At most ``known_pairs`` pairs are sent to every task.  Both files must be readable on every executor.
    """
    spark = docs.sparkSession
    pairs = linked_pairs(docs, byte_level_path, piece_path, text_col)
    table = frequent_pairs(pairs, known_pairs)
    # Before the first pair stands one that no link has.
    known = spark.sparkContext.broadcast([np.append(np.array([nothing], np.int64), table[c].cast(pa.int64()).to_numpy())
                                          for c, nothing in (("pair", -1), ("n", 0), ("best", 0))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _aligned(byte_level_path, piece_path)
        looked_up = LookedUpLinks(aligned, *known.value)
        for texts, ids in _runs_of_texts(batches):
            if len(aligned) > KEPT_STRINGS:
                aligned.clear()
                looked_up = LookedUpLinks(aligned, *known.value)
            index, bounds = aligned.number(texts)
            looked_up.update()
            values = {**aligned.values, **looked_up.values}
            ends, data = _joined(aligned.groups, index, bounds)
            ends, data = ends.tolist(), memoryview(data)
            digests = [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]
            yield pa.record_batch([ids, *(pa.array(sum_by_text(values[c][index], bounds)) for c in COUNTS),
                                   pa.array(digests, pa.string()), looked_up.others_of(index, bounds)],
                                  names=["id", *COUNTS, "groups_sha256", "others"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, others array<long>"
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id")).mapInArrow(align, schema)
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    others = (rows.select("row", F.explode("others").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("links"))
                  .join(pairs, "pair").groupBy("row")
                  .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
                       F.sum(F.col("links") * F.col("n")).alias("more_count")))

    def total(column: str, more: str):
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return rows.join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", total("n_best", "more_best"),
        total("count_sum", "more_count"), "groups_sha256")


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level BPE and sentencepiece tokens of every document align."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                        os.path.join(tokenizers, "piece_bpe_32k.model"))
