"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams.

A document is the set of its distinct shingles.  Shingles are hashed into groups, and the numbers of
shingles per group make the document a point:

1. Bring together.  Two sets that link differ in few shingles, so with one group more than that at
   least one group holds the same shingles in both.  A hash of each group's shingles is a key.  There
   are half as many groups again, so each document can leave out its most frequent keys, such as those
   of a passage that many documents quote, and every link's two documents still share a key.  The
   smallest document under a key gathers the others; a pair that shares many keys is gathered once.
2. Search.  The gathered points go into an R-tree.  The sum of coordinate minima of two points, or of a
   point and a node's corner, bounds the shingles in common; what stays below the needed overlap is
   passed over.  Only documents that may link to another one go on with their texts.
3. Verify.  Pairs that pass are compared exactly.  Documents already connected need no further link,
   so a group of thousands of copies costs about one comparison per document.

Gatherings have no cap.  Large ones are cut into cells of bounded size: each cell sees the gathering
document first, and only documents that do not link to it are compared across all cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_root, written
from .components import connected_components
from .rows import free_name
from .textarrays import lower_ascii, mix, powers, span_hashes, text_slices, window_hashes, words

U64 = np.uint64
BAND = 1.5  # sizes within one band share a grouping
POINT = 64  # the least number of coordinates of a point
SALTS = 16  # parts that the copies of one text are dealt to
COUNTERS = 1 << 18  # counters that tell frequent keys from rare ones, whatever the number of keys


@dataclass(frozen=True)
class Rule:
    """Documents link if 100 * |A and B| >= percent * |A or B|, over shingles of ``size`` words."""

    size: int = 5
    percent: int = 80

    def links(self, both: int, a: int, b: int) -> bool:
        return 100 * both >= self.percent * (a + b - both)

    def needed(self, total):
        """The least overlap of two linked sets whose sizes add up to ``total``."""
        return self.percent * total / (100 + self.percent)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; fewer words than ``size`` are one shingle."""
    for texts in text_slices(column):
        data = lower_ascii(texts.data)
        found = words(texts)
        hashes = span_hashes(data, found.starts, found.ends)
        windows, bounds = window_hashes(hashes, found.bounds, size)
        for i in range(len(texts)):
            if bounds[i + 1] > bounds[i]:
                yield np.unique(windows[bounds[i]:bounds[i + 1]])
            else:
                own = hashes[found.bounds[i]:found.bounds[i + 1]]
                yield mix((own * powers(len(own) + 1)[1:]).sum(keepdims=True) + U64(len(own))) if len(own) else own


def _band(n: int) -> int:
    return int(np.floor(np.log(n) / np.log(BAND) + 1e-9))


@lru_cache(maxsize=None)
def _grouping(band: int, percent: int) -> tuple[int, int]:
    """Number of groups, and how many may differ, for links whose smaller set is in ``band``."""
    differ = (100 - percent) * int(np.ceil(BAND ** (band + 1) + 1e-6)) // percent
    return differ + 1 + (differ + 1) // 2 if differ else 1, differ


def group_keys(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Per band the keys of all groups, and how many of them suffice.

    Put the keys of all sets in any one order: two linked sets share one of their first that many keys.
    At most ``differ`` keys of a set are not shared, so the first shared one has at most that many before it.
    """
    n, out = len(shingles), []
    if not n:
        return out
    # Down to the band of the smallest set that can still link to this one.
    for band in range(_band(n), _band(max(1, -(-percent * n // 100))) - 1, -1):
        groups, differ = _grouping(band, percent)
        sums = np.zeros(groups, U64)
        np.add.at(sums, (shingles >> U64(7)) % U64(groups), mix(shingles ^ U64(0x5851F42D4C957F2D)))
        out.append((mix(mix(sums) + U64(band << 40) + np.arange(groups, dtype=U64)), differ + 1))
    return out


def _key_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[tuple[np.ndarray, ...]]:
    """Parts of (doc, keys, enough) as arrays: docs and needed numbers per list of keys, list lengths, keys."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            doc, keys, enough = batch.slice(start, rows).columns
            lists = keys.flatten()
            yield (np.repeat(doc.to_numpy(), keys.value_lengths().to_numpy()), enough.flatten().to_numpy(),
                   lists.value_lengths().to_numpy(), lists.flatten().to_numpy())


def key_counts(sets: DataFrame) -> np.ndarray:
    """How many keys of all documents fall on each of a fixed number of counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for *_, keys in _key_parts(batches):
            counts += np.bincount(keys & (COUNTERS - 1), minlength=COUNTERS)
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], names=["counter", "n"])

    counts = np.zeros(COUNTERS, np.int64)
    found = sets.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_keys(sets: DataFrame) -> DataFrame:
    """(key, doc): of each list of keys as many as suffice, those with the smallest counts."""
    counts = sets.sparkSession.sparkContext.broadcast(key_counts(sets))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, enough, lengths, keys in _key_parts(batches):
            of = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((keys, counts.value[keys & (COUNTERS - 1)], of))
            place = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            chosen = order[place < enough[of]]
            yield pa.record_batch([pa.array(keys[chosen]), pa.array(doc[of[chosen]])], names=["key", "doc"])

    return sets.mapInArrow(choose, "key long, doc long")


def gathered(keys: DataFrame) -> DataFrame:
    """Distinct pairs (pivot, other): under each key, the smallest document with every other one."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, pivot = None, None
        for batch in batches:
            key, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(key):
                continue
            new = np.append(key[0] != last_key, key[1:] != key[:-1])
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            pivots = np.where(start >= 0, doc[start], doc[0] if pivot is None else pivot)
            last_key, pivot = key[-1], pivots[-1]
            found = np.unique(np.stack([pivots, doc], axis=1)[pivots != doc], axis=0)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["pivot", "other"])

    return keys.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(pairs, "pivot long, other long").distinct()


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """The set as a point: shingles per group, in so many groups (a power of two) that each holds about eight."""
    size = POINT
    while True:
        counts = np.bincount((shingles & U64(size - 1)).astype(np.int64), minlength=size)
        if len(shingles) <= 8 * size and counts.max() < 256:
            return counts.astype(np.uint8)
        size *= 2


def comparable(vectors: list[np.ndarray], room: int = 1 << 22) -> np.ndarray:
    """The points with as many coordinates as the shortest one has, or fewer where many points need the room."""
    size = min(map(len, vectors))
    while size > POINT and size * len(vectors) > room:
        size //= 2
    return np.stack([v.reshape(-1, size).sum(axis=0, dtype=np.int32) for v in vectors])


class RTree:
    """Points in nodes of up to ``fan`` children; a node knows its largest coordinates and smallest total."""

    def __init__(self, points: np.ndarray, fan: int = 16):
        self.points, self.totals = points, points.sum(axis=1)
        self.order = np.lexsort((points.argmax(axis=1), self.totals))
        self.levels = [(points[self.order], self.totals[self.order])]
        self.fan = fan
        while len(self.levels[-1][0]) > fan:
            corners, least = self.levels[-1]
            cuts = np.arange(0, len(corners), fan)
            self.levels.append((np.maximum.reduceat(corners, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: np.ndarray, rule: Rule) -> np.ndarray:
        """Numbers of the points whose overlap with ``point`` may suffice, the largest bound first."""
        total = point.sum()
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[level]
            bound = np.minimum(corners[at], point).sum(axis=1)
            passed = bound >= rule.needed(total + least[at]) - 1e-9
            at, bound = at[passed], bound[passed]
            if level:
                at = (at[:, None] * self.fan + np.arange(self.fan)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        return self.order[at[np.argsort(-bound, kind="stable")]]


def spanning_links(sets: list[np.ndarray], queries: np.ndarray, rule: Rule) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all that is connected by links with a query at one end; and each set's component.

    ``queries`` are asked in order; between two sets that are connected already no link is sought.
    """
    points = comparable([count_vector(s) for s in sets])
    tree, component, found = RTree(points), np.arange(len(sets)), []
    for q in queries:
        if (component == component[q]).all():
            break
        for other in tree.search(points[q], rule):
            if component[other] == component[q]:
                continue
            both = len(np.intersect1d(sets[q], sets[other], assume_unique=True))
            if rule.links(both, len(sets[q]), len(sets[other])):
                found.append((int(q), int(other)))
                component[component == component[other]] = component[q]
    return found, component


def may_link(docs: np.ndarray, points: np.ndarray, asks: np.ndarray, rule: Rule) -> np.ndarray:
    """Which documents may link to another one, by their points, if those that ``asks`` marks are compared with all."""
    tree, found = RTree(points), np.zeros(len(docs), bool)
    for q in np.flatnonzero(asks):
        if found[q] and asks.all():
            continue  # its partners ask for themselves
        near = tree.search(points[q], rule)
        near = near[docs[near] != docs[q]]
        found[near] = True
        found[q] |= len(near) > 0
    return found


def _by_cell(work, names: list[str]):
    """Apply ``work(pivot, cell, rows)`` to the rows (asks, doc, content) of every cell; they come sorted by cell."""
    def record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, out = None, [], []
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                for pivot, cell, *row in zip(*[c.to_pylist() for c in batch.slice(part, 256).columns], strict=True):
                    if (pivot, cell) != current:
                        if rows:
                            out += work(*current, rows)
                        current, rows = (pivot, cell), []
                    rows.append(row)
                if len(out) > 10_000:
                    yield record_batch(out)
                    out = []
        if rows:
            out += work(*current, rows)
        if out:
            yield record_batch(out)

    return run


def _linked(cells: DataFrame, points: DataFrame, texts: DataFrame, rule: Rule, path: str, broadcast_rows: int) -> DataFrame:
    """What the cells (pivot, cell, asks, doc) find: links (a, b), and who did not link to a pivot that asked alone (a, null)."""
    spark = cells.sparkSession

    def search(pivot: int, cell: int, rows: list) -> list[tuple]:
        asks, docs, vectors = zip(*rows, strict=True)
        near = may_link(np.array(docs), comparable([np.frombuffer(v, np.uint8) for v in vectors]), np.array(asks) > 0, rule)
        return [(pivot, cell, *row) for row in zip(asks, docs, near.astype(int).tolist(), strict=True)]

    def verify(pivot: int, cell: int, rows: list) -> list[tuple]:
        docs = np.array([r[1] for r in rows])
        sets = list(shingle_sets(pa.array([r[2] for r in rows]), rule.size))
        asks = np.flatnonzero([r[0] > 0 for r in rows])
        found, component = spanning_links(sets, asks, rule)
        links = [(pivot, int(docs[a]), int(docs[b])) for a, b in found]
        if all(r[0] in (0, 2) for r in rows):  # only the pivot has asked: tell who is left
            links += [(pivot, int(d), None) for d in docs[~np.isin(component, component[asks])]]
        return links

    def sorted_cells(rows: DataFrame, content: str) -> DataFrame:
        return (rows.select("pivot", "cell", "asks", "doc", content)
                    .repartition("pivot", "cell").sortWithinPartitions("pivot", "cell", F.desc("asks"), "doc"))

    (sorted_cells(cells.join(points, "doc"), "point")
        .mapInArrow(_by_cell(search, ["pivot", "cell", "asks", "doc", "near"]),
                    "pivot long, cell long, asks long, doc long, near long").write.parquet(f"{path}-near"))
    searched = spark.read.parquet(f"{path}-near")
    near = searched.filter("near = 1").drop("near").distinct()
    few = near.count() <= broadcast_rows
    (sorted_cells(texts.join(F.broadcast(near) if few else near, "doc"), "text")
        .mapInArrow(_by_cell(verify, ["pivot", "a", "b"]), "pivot long, a long, b long").write.parquet(path))
    far = searched.filter("near = 0 and asks = 0").select("pivot", F.col("doc").alias("a"), F.lit(None).cast("long").alias("b"))
    return spark.read.parquet(path).unionByName(far)


def link_documents(docs: DataFrame, rule: Rule = Rule(), text_col: str = "text", id_col: str = "doc_id",
                   cell_rows: int = 1000, broadcast_rows: int = 500_000) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Texts without words (null, empty, white space) have no shingles and link to nothing; rows without an
    id get a null component.  Rows with one id count as one document, whatever their texts.  Ids are
    whole numbers.  An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "near-duplicates")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            n, first, second, points, keys, enough, ends, seen = [], [], [], [], [], [], [0], set()
            for i, s in enumerate(shingle_sets(batch.column(1), rule.size)):
                n.append(len(s))
                first.append(int(s.sum().view(np.int64)) if len(s) else 0)
                second.append(int(mix(s ^ U64(0xA5A5A5A5)).sum().view(np.int64)) if len(s) else 0)
                points.append(count_vector(s).tobytes())
                # A copy within the batch is found by its set; its keys would only repeat.
                new = ids[i].is_valid and (first[-1], second[-1]) not in seen
                if new:
                    seen.add((first[-1], second[-1]))
                for found, needed in group_keys(s, rule.percent) if new else ():
                    keys.append(found.view(np.int64))
                    enough.append(needed)
                ends.append(len(keys))
            cuts = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch([ids, pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                                   pa.array(points, pa.binary()), pa.ListArray.from_arrays(ends, lists),
                                   pa.ListArray.from_arrays(ends, pa.array(enough, pa.int32()))],
                                  names=["doc", "n_shingles", "set_a", "set_b", "point", "keys", "enough"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    rows.mapInArrow(sketch, "doc long, n_shingles long, set_a long, set_b long, point binary, keys array<array<long>>, "
                            "enough array<int>").write.parquet(f"{root}/sets")
    sets = spark.read.parquet(f"{root}/sets")

    # Equal sets need no search: they are linked to their smallest document.  The join is salted, as one
    # set may belong to a large part of all documents.
    same = (sets.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                .agg(F.min("doc").alias("least"), F.max("doc").alias("most")).filter("least < most").drop("most")
                .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    copies = (sets.drop("point", "keys", "enough").withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int"))
                  .join(same, ["set_a", "set_b", "n_shingles", "salt"])
                  .filter("doc <> least").select(F.col("doc").alias("a"), F.col("least").alias("b")).distinct())
    copies.write.parquet(f"{root}/copies")
    copies = spark.read.parquet(f"{root}/copies")

    pairs = gathered(rare_keys(sets.filter("doc is not null").select("doc", "keys", "enough")))
    for side in ("pivot", "other"):  # a copy stands for its smallest document
        pairs = (pairs.join(copies.select(F.col("a").alias(side), F.col("b").alias("least")), side, "left")
                      .withColumn(side, F.coalesce("least", side)).drop("least"))
    pairs.filter("pivot <> other").distinct().write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")

    texts, points = rows.filter("text is not null"), sets.select("doc", "point")
    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("cells"))
    member = F.pmod(F.xxhash64("other"), F.col("cells")).cast("int")
    members = pairs.join(sizes, "pivot").select("pivot", "cells", member.alias("cell"), F.col("other").alias("doc"))
    pivots = sizes.select("pivot", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"),
                          F.lit(2).alias("asks"), F.col("pivot").alias("doc"))
    # In a single cell everyone asks; in one of many only the pivot does at first.
    first = pivots.unionByName(members.select("pivot", "cell", (F.col("cells") == 1).cast("int").alias("asks"), "doc"))
    found = _linked(first, points, texts, rule, f"{root}/links", broadcast_rows)
    links = found.filter("b is not null").select("a", "b")

    left = (found.filter("b is null").join(sizes.filter("cells > 1"), "pivot")
                 .select("pivot", F.col("a").alias("doc"), "cells").distinct())
    askers = left.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("turns"))
    if not askers.isEmpty():
        # Who does not link to the pivot asks in every cell; many askers take turns.
        turn = F.pmod(F.xxhash64("doc", F.lit("turn")), F.col("turns")).cast("int")
        asking = (left.join(askers, "pivot").withColumn("turn", turn)
                      .withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
                      .select("pivot", (F.col("cell") * F.col("turns") + F.col("turn")).alias("cell"), F.lit(3).alias("asks"), "doc"))
        asked = (members.join(askers, "pivot")
                        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
                        .select("pivot", (F.col("cell") * F.col("turns") + F.col("turn")).alias("cell"), F.lit(0).alias("asks"), "doc"))
        more = _linked(asking.unionByName(asked), points, texts, rule, f"{root}/more-links", broadcast_rows)
        links = links.unionByName(more.filter("b is not null").select("a", "b"))

    roots = connected_components(links.unionByName(copies), f"{root}/components")
    return (sets.select("doc", "n_shingles").join(roots, sets["doc"] == roots["node"], "left")
                .select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("root", "doc").alias("component_id")))


def one_of_each(docs: DataFrame, rule: Rule = Rule(), text_col: str = "text", id_col: str = "doc_id",
                broadcast_ids: int = 500_000) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the document with the smallest id stays.

    Every row is a document of its own, also where several share an id or have none.  Texts without words
    all stay.
    """
    key, rows = id_col, docs
    by_id = docs.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    if not by_id.filter("id is null or n > 1").isEmpty():
        # Numbers in the order of the ids, written as they must not change between two readings.
        key = free_name(docs, "row_number")
        ordered = docs.orderBy(F.asc_nulls_last(F.col(id_col).cast("long")), F.xxhash64(text_col))
        rows = written(ordered.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    found = link_documents(rows.select(key, text_col), rule, text_col, key)
    surplus = written(found.filter(F.col("component_id") != F.col(key)).select(F.col(key).alias("surplus_id")),
                      "near-duplicate-ids")
    few = surplus.count() <= broadcast_ids
    return rows.join(F.broadcast(surplus) if few else surplus, F.col(key).cast("long") == F.col("surplus_id"),
                     "left_anti").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: four-word shingles, similarity of 0.85 or more."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"), Rule(4, 85))
