"""Packing documents into fixed-length training sequences by hierarchical best fit.

1. Tokenize: every document becomes its token ids and one end id, cut into pieces only where it is
   longer than a sequence.  Only lengths and checksums of pieces travel on; ids are made again when
   sequences are written out.
2. Local rounds: pieces are dealt into groups of bounded size, and each task packs its group by best
   fit, longest first.  Nearly full bins are final.
3. Merge rounds: underfull bins of several groups meet as items of the next best-fit round, in fewer
   groups, until one group is left or a round joins nothing any more.

A task never holds more than ``group_size`` items of a few dozen bytes.  Every round is written to
the shared folder, so a lost executor costs the tasks it ran and nothing else.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_root
from .pieces import PieceTable

PIECE = "piece int, start long, length long, ids_crc32 long"


def document_ids(text: str, table: PieceTable, end_id: int = 0) -> bytes:
    """Token ids of a whole text and the end id, as little-endian 32-bit numbers.

    The tokenizer drops white space and no token crosses it, so words are looked up one by one.
    """
    words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
    return b"".join(map(table.__getitem__, words)) + end_id.to_bytes(4, "little")


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, text_col: str = "text",
               id_col: str = "doc_id") -> DataFrame:
    """One row per piece: the document's id, piece number, start, length and CRC-32 of its ids."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(tokenizer_path)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(document_ids(text.as_py() or "", table))
                table.make_room()
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                                   pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                                   pa.array(sums, pa.int64())],
                                  names=["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .mapInArrow(cut, f"id {id_type}, {PIECE}"))


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the fullest bin that still takes it."""
    bins = np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    rooms = 0  # bit r is set if a bin has r free
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, n_bins
            n_bins += 1
        bins[item] = target
        left = room - size
        if left:
            with_room[left].append(target)
            rooms |= 1 << left
    return bins


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    at = np.cumsum(lengths) - lengths
    return np.repeat(starts - at, lengths) + np.arange(int(lengths.sum()))


def _groups(batches: Iterator[pa.RecordBatch], group_size: int) -> Iterator[pa.Table]:
    """The rows of a task in groups of ``group_size``; the last may be smaller."""
    waiting, n = [], 0
    for batch in batches:
        while n + batch.num_rows >= group_size:
            yield pa.Table.from_batches([*waiting, batch.slice(0, group_size - n)])
            batch, waiting, n = batch.slice(group_size - n), [], 0
        if batch.num_rows:
            waiting.append(batch)
            n += batch.num_rows
    if n:
        yield pa.Table.from_batches(waiting)


def _pack_groups(capacity: int, full: int, level: int, group_size: int):
    """Pack the items of a task by groups: rows (filled, members), where a member knows its offset in the item."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = (level << 56) + (TaskContext.get().partitionId() << 32)
        for rows in _groups(batches, group_size):
            packed = pack_rows(rows, sequence)
            sequence += packed.num_rows
            yield packed

    def pack_rows(rows: pa.Table, sequence: int) -> pa.RecordBatch:
        sizes = rows["filled"].to_numpy()
        members = rows["members"].combine_chunks()
        counts = pc.list_value_length(members).to_numpy()
        bins = best_fit(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        # Where each item begins in its bin.
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        n_items = np.diff(np.append(first, len(order)))
        base = before - np.repeat(before[first], n_items)
        flat = members.flatten()
        at = np.cumsum(counts) - counts
        flat = flat.take(pa.array(_ranges(at[order], counts[order])))
        fields = {f.name: flat.field(f.name) for f in flat.type}
        fields["offset"] = pc.add(fields["offset"], pa.array(np.repeat(base, counts[order])))
        ends = np.append(0, np.cumsum(np.add.reduceat(counts[order], first))).astype(np.int32)
        filled = np.add.reduceat(sizes[order], first)
        ids = sequence + np.arange(len(first), dtype=np.int64)
        return pa.record_batch(
            [pa.array(ids), pa.array(filled), pa.array(filled >= full),
             pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields.values(), fields.keys()))],
            names=["sequence_id", "filled", "final", "members"])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, work_dir: str, group_size: int = 50_000, fan_in: int = 8,
                nearly_full: float = 0.99, max_tasks: int = 10_000) -> DataFrame:
    """Give every piece a sequence and an offset there; sequences are gapless from 0.

    ``pieces`` should be a written table (it is read twice) whose lengths are 1 to ``capacity``.  A round has
    one task per group, or ``max_tasks`` tasks that pack several groups one after another.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    member = F.struct(*names, F.lit(0).cast("long").alias("offset"))
    items = pieces.select(F.col("length").alias("filled"), F.array(member).alias("members"))
    member_type = items.schema["members"].dataType.simpleString()
    schema = f"sequence_id long, filled long, final boolean, members {member_type}"
    left = pieces.count()
    groups = max(1, math.ceil(left / group_size))
    done, level = [], 0
    while True:
        path = f"{work_dir}/round={level}"
        # A task's share of a round-robin deal can exceed the mean by a few rows, which a group must still take.
        room = group_size + group_size // 10 + 1000
        (items.repartition(min(groups, max_tasks))
              .mapInArrow(_pack_groups(capacity, int(nearly_full * capacity), level, room), schema)
              .write.parquet(path))
        packed = spark.read.schema(schema).parquet(path)
        before, left = left, packed.filter(~F.col("final")).count()
        # One group has seen all that is left, or a merge round has joined nothing: the rest is final.
        if groups == 1 or not left or (level and left == before):
            done.append(packed)
            break
        done.append(packed.filter("final"))
        items = packed.filter(~F.col("final")).select("filled", "members")
        groups = max(1, math.ceil(left / group_size), math.ceil(groups / fan_in) if left < group_size else 1)
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return (out.select("sequence_id", F.explode("members").alias("m"))
               .select(*[F.col(f"m.{n}").alias(n) for n in names], "sequence_id", F.col("m.offset").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Per piece: document id, piece number, start in the document's ids, length, CRC-32 of its ids, and
    the sequence and offset where it stands.  Only documents longer than a sequence are cut.  A null or
    empty text is its end id alone.  Repeated rows and ids are packed row by row; an empty table gives
    no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "packing")
    pieces = cut_pieces(docs, tokenizer_path, capacity, text_col, id_col)
    pieces.write.parquet(f"{root}/pieces")
    pieces = spark.read.schema(pieces.schema).parquet(f"{root}/pieces")
    packed = pack_pieces(pieces, capacity, root)
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 word-BPE tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
