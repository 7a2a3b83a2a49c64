"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives its prefix array: hashes of all prefixes modulo a prime.  The difference of
two entries is the hash of the span between them, so any two spans compare in constant time, and the
longest common extension of two positions is found by binary search.  A fingerprint is the hash of the
whole text and a sketch of its short spans: span hashes fall into bins, and each bin keeps its smallest.
Texts that share many spans agree in as many bins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_root
from .textarrays import mix

U64 = np.uint64
PRIME = U64((1 << 31) - 1)
BASES = (1_000_003, 1_315_423_911)
SPAN = 16  # characters of a sketched span
BINS = 128


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo 2 ** 31 - 1, for x below 2 ** 62."""
    x = (x & PRIME) + (x >> U64(31))
    x = (x & PRIME) + (x >> U64(31))
    return np.where(x >= PRIME, x - PRIME, x)


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """At least n powers of ``base``, doubled as needed and kept for the next texts."""
    table = _TABLES.get(base, np.ones(1, U64))
    while len(table) < n:
        table = np.concatenate([table, _reduce(table * U64(pow(base, len(table), int(PRIME))))])
    _TABLES[base] = table
    return table


class PrefixHashes:
    """Prefix arrays of some texts; text i has the code points ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Sequence[str]):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(U64) + U64(1)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        self.sums = [np.concatenate([np.zeros(1, U64), _reduce(np.cumsum(_reduce(codes * _powers(b, len(codes))[:len(codes)])))])
                     for b in BASES]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray, brief: bool = False) -> np.ndarray:
        """Hashes of spans (places in the joined texts), equal for equal spans wherever they stand.

        They have 62 bits; ``brief`` ones have 31, enough for a sketch, at half the work.
        """
        out = np.zeros(len(starts), U64)
        for base, sums in zip(BASES[:1] if brief else BASES, self.sums, strict=False):
            shift = _powers(pow(base, -1, int(PRIME)), len(sums))[starts]
            out = (out << U64(31)) | _reduce(_reduce(sums[ends] + PRIME - sums[starts]) * shift)
        return out


def common_extension(a: PrefixHashes, at_a: np.ndarray, b: PrefixHashes, at_b: np.ndarray,
                     limit: np.ndarray) -> np.ndarray:
    """How many characters agree from places ``at_a`` and ``at_b`` on, up to ``limit``; by binary search."""
    low, high = np.zeros(len(limit), np.int64), limit.astype(np.int64).copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = a.spans(at_a, at_a + middle) == b.spans(at_b, at_b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sketches(hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the hash of the whole and one byte per bin (0: no span fell into it)."""
    n, lengths = len(hashes.lengths), hashes.lengths
    whole = mix(hashes.spans(hashes.offsets[:-1], hashes.offsets[1:]) + lengths.astype(U64) * U64(0x9E3779B97F4A7C15))
    counts = np.where(lengths, np.maximum(lengths - SPAN + 1, 1), 0)  # a short text is one span
    text = np.repeat(np.arange(n), counts)
    starts = np.repeat(hashes.offsets[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(len(text))
    spans = mix(hashes.spans(starts, np.minimum(starts + SPAN, hashes.offsets[text + 1]), brief=True))
    least = np.full(n * BINS, ~U64(0))
    np.minimum.at(least, text * BINS + (spans & U64(BINS - 1)).astype(np.int64), spans >> U64(7))
    found = least != ~U64(0)
    values = np.where(found, mix(least) % U64(255) + U64(1), U64(0)).astype(np.uint8)
    return whole, values.reshape(n, BINS)


def likeness(whole_a: np.ndarray, bins_a: np.ndarray, whole_b: np.ndarray, bins_b: np.ndarray) -> np.ndarray:
    """The share of their spans that two texts have in common, as their fingerprints tell; 1 if equal."""
    used = (bins_a != 0) | (bins_b != 0)
    same = ((bins_a == bins_b) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
    same = np.clip((same - 1 / 255) / (1 - 1 / 255), 0, 1)  # bins that agree by chance
    return np.where(whole_a == whole_b, 1.0, 2 * same / (1 + same))


def as_text(whole: np.ndarray, bins: np.ndarray) -> list[str]:
    return [f"{w:016x}{row.tobytes().hex()}" for w, row in zip(whole.tolist(), bins, strict=True)]


def replace_end(text: str, after: str) -> str:
    """``text`` with its last third (rounded down) replaced by as many characters from the start of ``after``."""
    n = len(text) // 3
    return text[:len(text) - n] + after[:n]


RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
          "near_next double, common_prefix long")


def compare_with_next(line: list[str]) -> list[pa.Array]:
    """The columns of ``RESULT`` for every text but the last, each against the one after it."""
    texts, following = line[:-1], line[1:]
    edited = [replace_end(t, f) for t, f in zip(texts, following, strict=True)]
    own, other = PrefixHashes(line), PrefixHashes(edited)
    (whole, bins), b = sketches(own), sketches(other)
    a, c = (whole[:-1], bins[:-1]), (whole[1:], bins[1:])
    lengths = own.lengths[:-1]
    prefix = common_extension(own, own.offsets[:-2], other, other.offsets[:-1], np.minimum(lengths, other.lengths))
    return [pa.array(lengths), pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
            pa.array(as_text(*a)), pa.array(as_text(*b)), pa.array(likeness(*a, *b)), pa.array(likeness(*a, *c)),
            pa.array(prefix)]


def fingerprint_edits(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      rows_per_task: int = 4000) -> DataFrame:
    """Fingerprints of every text and of its edit, whose last third comes from the next document.

    Documents stand in descending order of their id (null ids last, equal ids by a hash of the text), and
    the first follows the last.  Texts are sorted into ranges once; inside a range the next document is the
    next row.  Where a range ends, the task hands on its last text, and a second small step pairs it with
    the first of the next range.  Null texts are empty; repeated rows are documents of their own; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    names = [c.split()[0] for c in RESULT.split(", ")]
    schema = f"id {id_type}, {RESULT}, part long, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        waiting, id_arrow = None, None

        def border(role, key, text):
            row = {"id": [key], **{n: [None] for n in names}, "part": [part], "role": [role], "text": [text]}
            return pa.record_batch([pa.array(row["id"], id_arrow), *nothing, pa.array([part], pa.int64()),
                                    pa.array([role]), pa.array([text])], names=list(row))

        nothing = [pa.nulls(1, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]])
                   for c in RESULT.split(", ")]
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            at = 0
            while at < batch.num_rows:
                ids, texts, size = [], [], 0
                while at < batch.num_rows and size < 300_000:
                    ids.append(batch.column(0)[at].as_py())
                    texts.append(batch.column(1)[at].as_py())
                    size += len(texts[-1])
                    at += 1
                if waiting is None:
                    yield border("first", ids[0], texts[0])
                else:
                    ids.insert(0, waiting[0])
                    texts.insert(0, waiting[1])
                waiting = ids[-1], texts[-1]
                if len(texts) > 1:
                    n = len(texts) - 1
                    yield pa.record_batch(
                        [pa.array(ids[:-1], id_arrow), *compare_with_next(texts),
                         pa.array([part] * n, pa.int64()), pa.array(["inner"] * n), pa.nulls(n, pa.string())],
                        names=["id", *names, "part", "role", "text"])
        if waiting is not None:
            yield border("last", *waiting)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.desc_nulls_last("id"), F.xxhash64("text")]
    n = max(1, docs.count() // rows_per_task)
    path = f"{new_run_root(spark, 'fingerprints')}/ranges"
    rows.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(run, schema).write.parquet(path)
    done = spark.read.schema(schema).parquet(path)

    # One first and one last text per range; only range numbers are ordered in one place.
    first = done.filter("role = 'first'").select("part", F.col("text").alias("following"))
    parts = done.filter("role = 'first'").select("part")
    everywhere = Window.orderBy("part")
    whole = everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = parts.select("part", F.coalesce(F.lead("part").over(everywhere), F.min("part").over(whole)).alias("next"))
    pairs = (done.filter("role = 'last'").select("id", "part", "text").join(after, "part")
                 .join(first.withColumnRenamed("part", "next"), "next").select("id", "text", "following"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                line = [batch.column(1)[at].as_py(), batch.column(2)[at].as_py()]
                yield pa.record_batch([batch.column(0).slice(at, 1), *compare_with_next(line)], names=["id", *names])

    out = done.filter("role = 'inner'").select("id", *names).unionByName(pairs.mapInArrow(finish, f"id {id_type}, {RESULT}"))
    return out.withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edits, and how alike they are."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
