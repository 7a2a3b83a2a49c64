"""Token files: the ids of whole documents, entropy-coded in blocks that decode on their own.

A file holds one table of token frequencies and then blocks that share it.  The coder is a range
asymmetric numeral system (rANS): its state is a number, and a frequent token makes it grow less than a rare
one.  Many states run side by side, token i going to state i modulo their number, so numpy codes a token of
every state in one step.  A block is cut into sections.  At the head of each stands a checkpoint: the states
and the place in the data from which to decode it, so all sections of a block are decoded at once, or
only those that a reader wants.  A checksum guards every block.

Documents lie in ascending order of their ids.  Tasks write files under names of their own attempt, and only
those of finished tasks are listed in the index, so a repeated task leaves no double documents.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_root
from .packing import document_ids
from .pieces import PieceTable

MAGIC = b"TOKRANS1"
LANES = 32          # states of a section
STEPS = 512         # tokens that each state of a full section codes
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 24
_LOW = np.uint64(1 << 31)  # states lie between this and 2 ** 63, and move 32 bits at a time
_WORD = np.uint64(32)
_HEAD = struct.Struct("<IIIIQQ")  # checksum of the rest, documents, sections, steps, tokens, words


# -- coding ---------------------------------------------------------------------------------------

@dataclass
class Frequencies:
    """Shares of all tokens, as numbers that add up to ``2 ** bits``; every token that occurs has 1 at least."""

    tokens: np.ndarray
    shares: np.ndarray
    bits: int

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        tokens, counts = np.unique(ids, return_counts=True)
        bits = max(12, len(tokens).bit_length() + 4)
        shares = 1 + counts * ((1 << bits) - len(tokens)) // counts.sum()
        shares[np.argmax(counts)] += (1 << bits) - shares.sum()
        return cls(tokens.astype(np.uint32), shares.astype(np.uint32), bits)

    def __post_init__(self) -> None:
        self.share = self.shares.astype(np.uint64)
        self.start = (np.cumsum(self.share) - self.share).astype(np.uint64)

    def to_bytes(self) -> bytes:
        packed = zlib.compress(self.tokens.astype("<u4").tobytes() + self.shares.astype("<u4").tobytes(), 1)
        return MAGIC + struct.pack("<III", self.bits, len(self.tokens), len(packed)) + packed

    @classmethod
    def read(cls, file) -> Frequencies:
        file.seek(0)
        magic, bits, n, size = struct.unpack("<8sIII", file.read(20))
        if magic != MAGIC:
            raise ValueError("not a token file")
        both = np.frombuffer(zlib.decompress(file.read(size)), "<u4")
        return cls(both[:n], both[n:], bits)


def encode(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Code ids: the states at the head of each section, the words of all sections, where each begins, and the steps."""
    sections = max(1, -(-len(ids) // (LANES * STEPS)))
    steps = -(-len(ids) // (LANES * sections))
    grid = np.full(sections * steps * LANES, np.argmax(table.share))  # the commonest token fills the last section up
    grid[:len(ids)] = np.searchsorted(table.tokens, ids)
    grid = grid.reshape(sections, steps, LANES)
    words, moved = np.empty(grid.shape, np.uint32), np.empty(grid.shape, bool)
    states = np.full((sections, LANES), _LOW)
    bits = np.uint64(table.bits)
    for step in range(steps - 1, -1, -1):  # the last token goes in first and comes out last
        token = grid[:, step]
        share = table.share[token]
        moved[:, step] = full = states >= share << (np.uint64(63) - bits)
        words[:, step] = states.astype(np.uint32)
        states = np.where(full, states >> _WORD, states)
        whole = states // share
        states = (whole << bits) + (states - whole * share) + table.start[token]
    return states, words[moved], np.append(0, np.cumsum(moved.sum(axis=(1, 2)))[:-1]), steps


def decode(states: np.ndarray, words: np.ndarray, starts: np.ndarray, steps: int, table: Frequencies,
           slots: np.ndarray) -> np.ndarray:
    """The ids of all sections whose states and word offsets are given; ``slots`` is ``slot_tokens(table)``."""
    out = np.empty((len(states), steps, LANES), np.uint32)
    words = np.append(words, np.zeros(LANES, np.uint32)).astype(np.uint64)
    at = starts.astype(np.int64)[:, None]
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for step in range(steps):
        slot = states & mask
        out[:, step] = token = slots[slot]
        states = table.share[token] * (states >> bits) + slot - table.start[token]
        low = states < _LOW
        behind = np.cumsum(low, axis=1)
        states = np.where(low, (states << _WORD) | words[at + behind - low], states)
        at = at + behind[:, -1:]
    return table.tokens[out.reshape(-1)]


def slot_tokens(table: Frequencies) -> np.ndarray:
    """The number of the token that every value of a state's low bits stands for."""
    return np.repeat(np.arange(len(table.tokens), dtype=np.uint32), table.shares)


# -- blocks ---------------------------------------------------------------------------------------

def block_bytes(doc_ids: list[int | None], ids: list[bytes], table: Frequencies) -> bytes:
    """Some whole documents as one block."""
    lengths = np.array([len(i) // 4 for i in ids], "<u8")
    states, words, starts, steps = encode(np.frombuffer(b"".join(ids), "<u4"), table)
    body = b"".join([np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
                     np.array([i is not None for i in doc_ids], "u1").tobytes(), lengths.tobytes(),
                     states.astype("<u8").tobytes(), starts.astype("<u8").tobytes(), words.astype("<u4").tobytes()])
    head = _HEAD.pack(0, len(ids), len(states), steps, int(lengths.sum()), len(words))
    return struct.pack("<I", zlib.crc32(body, zlib.crc32(head[4:]))) + head[4:] + body


def read_block(block: bytes, table: Frequencies, slots: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The documents of a block: their ids, how many tokens each has, and all tokens."""
    checksum, n_docs, sections, steps, n_tokens, n_words = _HEAD.unpack_from(block)
    if zlib.crc32(memoryview(block)[4:]) != checksum:
        raise ValueError("damaged block: its checksum differs")
    at = _HEAD.size

    def take(dtype: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(block, dtype, n, at)
        at += part.nbytes
        return part

    doc_ids, known, lengths = take("<i8", n_docs), take("u1", n_docs), take("<u8", n_docs)
    states, starts = take("<u8", sections * LANES).reshape(sections, LANES), take("<u8", sections)
    tokens = decode(states, take("<u4", n_words), starts, steps, table, slots)[:n_tokens]
    return pa.array(doc_ids, mask=known == 0), lengths.astype(np.int64), tokens


# -- tables ---------------------------------------------------------------------------------------

INDEX = "part int, file int, name string, at long, size long, first long, n_tokens long"


def write_token_files(docs: DataFrame, tokenizer_path: str, root: str, text_col: str = "text", id_col: str = "doc_id",
                      end_id: int = 2) -> DataFrame:
    """Tokenize ``docs`` and write their ids under ``root`` in ascending order of documents; returns the index of blocks.

    Every document ends with ``end_id``.  Null ids stand first, equal ones in the order of a hash of their
    texts.  Only texts are shuffled: tokens are made where they are written.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTable(tokenizer_path, limit=300_000)
        files, base = arrow_fs.FileSystem.from_uri(root)
        files.create_dir(base, recursive=True)
        part, number, first = TaskContext.get().partitionId(), 0, 0

        def write_file(doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
            nonlocal first
            name, rows = f"{uuid.uuid4().hex}.tokens", []
            table = Frequencies.of(np.frombuffer(b"".join(ids), "<u4"))
            lengths = np.array([len(i) // 4 for i in ids])
            # A block ends with the document that fills it.
            block = (np.cumsum(lengths) - lengths) // BLOCK_TOKENS
            edges = np.flatnonzero(np.diff(block, prepend=-1)).tolist() + [len(ids)]
            with files.open_output_stream(f"{base}/{name}") as out:
                out.write(table.to_bytes())
                for i, j in zip(edges, edges[1:]):
                    at, n = out.tell(), int(lengths[i:j].sum())
                    data = block_bytes(doc_ids[i:j], ids[i:j], table)
                    out.write(data)
                    rows.append((part, number, name, at, len(data), first, n))
                    first += n
            names = [c.split()[0] for c in INDEX.split(", ")]
            return pa.record_batch([pa.array(c) for c in zip(*rows)], names=names).cast(_INDEX_SCHEMA)

        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                ids.append(document_ids(text.as_py() or "", pieces, end_id))
                size += len(ids[-1]) // 4
                pieces.make_room()
                if size >= FILE_TOKENS:
                    yield write_file(doc_ids, ids)
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield write_file(doc_ids, ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = F.xxhash64("text").alias("tie")  # a common id may fill several parts
    ranged = rows.select("id", order, "text").repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    ranged.select("id", "text").mapInArrow(write, INDEX).write.parquet(f"{root}-index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{root}-index")


_INDEX_SCHEMA = pa.schema([("part", pa.int32()), ("file", pa.int32()), ("name", pa.string()), ("at", pa.int64()),
                           ("size", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])


def read_token_files(index: DataFrame, root: str) -> DataFrame:
    """Every document of the indexed blocks: doc_id, start (tokens of all documents before it) and ids (little-endian
    32-bit numbers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_fs.FileSystem.from_uri(root)
        open_name, file, table, slots = None, None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["name"] != open_name:
                    open_name, file = row["name"], files.open_input_file(f"{base}/{row['name']}")
                    table = Frequencies.read(file)
                    slots = slot_tokens(table)
                file.seek(row["at"])
                doc_ids, lengths, tokens = read_block(file.read(row["size"]), table, slots)
                ends = np.cumsum(lengths)
                ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
                    None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(tokens.astype("<u4"))])
                yield pa.record_batch([doc_ids, pa.array(row["first"] + ends - lengths), ids.cast(pa.binary())],
                                      names=["doc_id", "start", "ids"])

    # Parts are few: a running sum over them places every block among all tokens.
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = index.join(before, "part").withColumn("first", F.col("first") + F.col("before"))
    blocks = index.count()
    tasks = min(max(1, blocks), max(2 * index.sparkSession.sparkContext.defaultParallelism, blocks // 64))
    return (placed.repartition(tasks, "name", "at").sortWithinPartitions("name", "at").select("name", "at", "size", "first")
                  .mapInArrow(read, "doc_id long, start long, ids binary"))


def archive_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id",
                   end_id: int = 2) -> DataFrame:
    """Write the tokens of ``docs`` to files and read them back: doc_id, start and ids per document.

    Ids of documents are integers.  Null and empty texts are their end id alone; repeated rows and ids are
    written row by row; other columns are ignored; an empty table gives no files and no rows.  The tokenizer
    file must be readable at ``tokenizer_path`` on every executor.
    """
    root = new_run_root(docs.sparkSession, "token-files")
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    return read_token_files(write_token_files(docs, tokenizer_path, root, text_col, id_col, end_id), root)


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the token files, its number of tokens and a checksum of their ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = archive_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
