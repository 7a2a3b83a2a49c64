"""Hand-built cases for hashing, parsing, merging, lists and the store.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
import gzip
import os
import tempfile

import pytest
import xxhash
from pyspark.sql import functions as F

from snapsync.functions.hashing import hash_hex, row_hash, row_hash_hex
from snapsync.operators.history import opened_versions, with_validity
from snapsync.operators.merge import apply_delta, change_detection, guarded_upsert
from snapsync.operators.normalize import assign_ids, split_explode
from snapsync.plans.landing_jobs import MissingKeyError, build_from_lines
from snapsync.plans.prepare import prepare_snapshot
from snapsync.plans.sync import ConstraintError, SnapshotSync
from snapsync.presets import DEFAULT_LISTS, GENRES, SNAPSHOT_TABLES, TITLE_BASICS, TITLE_RATINGS
from snapsync.sources import landing as L
from snapsync.sources.store import TableStore
from snapsync.sources.tsv_export import read_hashed_tsv, write_hashed_tsv
from snapsync.streaming.snapshot_stream import completion, snapshot_sync

D1, D2 = datetime.date(2026, 11, 1), datetime.date(2026, 11, 8)


def fresh_dir(spark) -> str:
    return tempfile.mkdtemp(prefix="snapsync-case-")


# -- hashing ---------------------------------------------------------------------------------

VECTORS = [
    ([""], "ef46db3751d8e999"),
    (["tt0000001", "5.7", "2100"], "f667b7bd69c06dab"),
    (["tt0000002", None, "15"], "1c276a33548416e1"),
    (["tt0000002", "", "15"], "1c276a33548416e1"),
    (["tt0000002", "15", None], "0fe2c50cc7ee4a25"),
    (["ab", "c"], "6dbf78ec71e863e9"),
    (["a", "bc"], "959a86859bbfb189"),
    (["nm0000001", "Zoë 漢"], "b23819f9b5bac44f"),
]


def test_hash_vectors(spark):
    width = 3
    rows = [tuple(v + [None] * (width - len(v))) for v, _ in VECTORS]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = []
    for (values, _), r in zip(VECTORS, df.collect()):
        cols = ["a", "b", "c"][:len(values)]
        got.append(spark.createDataFrame([r], df.schema).select(row_hash_hex(cols).alias("h")).first().h)
    assert got == [h for _, h in VECTORS]


def test_hash_matches_xxhash_on_random_text(spark):
    import random
    rng = random.Random(7)
    alphabet = "abcXYZ019 \t\\\"'éüß漢字Жж\x1f"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 120))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.h for r in df.select(row_hash_hex(["t"]).alias("h")).collect()]
    assert got == [xxhash.xxh64(t.encode("utf-8"), seed=0).hexdigest() for t in texts]


def test_binary_digest_round_trip(spark):
    df = spark.createDataFrame([("tt0000002", "15", None)], "a string, b string, c string")
    r = df.select(row_hash(["a", "b", "c"]).alias("d")).select("d", hash_hex(F.col("d")).alias("h")).first()
    assert len(r.d) == 8 and r.h == "0fe2c50cc7ee4a25" and bytes(r.d).hex() == r.h


# -- parsing landed files --------------------------------------------------------------------

DIRTY = ["tconst\taverageRating\tnumVotes", "tt1\t5.7\t10", "tt2\t\\N\t", "tt3\t\"7\tNA", "tt4\t1\t2\t3",
         "tt5\t6.0", "", "tt6\t 8 \ta\\Nb\r", "\\N\t1.0\t1", "tt7\t123456789\t1",
         "tconst\taverageRating\tnumVotes"]


def _land(root: str, relpath: str, lines: list[str]) -> None:
    path = os.path.join(root, relpath)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if path.endswith(".gz"):
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


@pytest.mark.parametrize("name", ["title.ratings.tsv", "title.ratings.tsv.gz"])
def test_dirty_file(spark, name):
    root = fresh_dir(spark)
    _land(root, f"landing/snapshot=2026-11-01/batch=0/{name}", DIRTY)
    lines = L.read_landed_files(spark, root)
    assert sorted(r.line_no for r in lines.collect()) == list(range(1, len(DIRTY) + 1))
    c = {r.line_no: r for r in L.classify_lines(lines, SNAPSHOT_TABLES).collect()}
    assert c[2].fields == ["tt1", "5.7", "10"]
    assert c[3].fields == ["tt2", "\\N", ""]
    assert c[4].fields == ["tt3", '"7', "NA"]
    assert c[5].status == "rejected" and c[5].reason == "too_many_fields"
    assert c[6].fields == ["tt5", "6.0", None]
    assert c[7].status == "skipped" and c[11].status == "skipped"
    assert c[8].fields == ["tt6", " 8 ", "a\\Nb"]
    rows = L.fields_as_columns(L.parse_lines(lines, SNAPSHOT_TABLES), TITLE_RATINGS, keep=["line_no"])
    prepared = prepare_snapshot(rows, TITLE_RATINGS)
    bad = {(r.tconst, tuple(v.violation for v in r._violations)) for r in prepared.rejects.collect()}
    assert bad == {(None, ("null_key",)), ("tt7", ("too_long",))}
    counts = L.load_counts(lines, SNAPSHOT_TABLES).first()
    assert (counts.data_lines, counts.skipped, counts.rejected, counts.accepted) == (10, 2, 1, 7)


def test_header_variants(spark):
    root = fresh_dir(spark)
    _land(root, "landing/snapshot=2026-11-01/b/title.ratings.tsv", ["numVotes\ttconst\textra", "3\ttt1\tx"])
    _land(root, "landing/snapshot=2026-11-01/b/title.episode.tsv", ["parentTconst\tseasonNumber", "tt9\t1"])
    _land(root, "landing/snapshot=2026-11-01/b/title.notes.tsv.gz", ["a\tb", "1\t2"])
    _land(root, "landing/snapshot=2026-11-01/c/title.crew.tsv", ["tconst\tdirectors\twriters"])
    lines = L.read_landed_files(spark, root)
    h = {os.path.basename(r.file_path): r for r in L.header_alignment(lines, SNAPSHOT_TABLES).collect()}
    ratings = h["title.ratings.tsv"]
    assert ratings.missing_columns == ["averageRating"] and ratings.extra_columns == ["extra"]
    assert ratings.reordered and not ratings.key_missing
    assert h["title.episode.tsv"].key_missing
    assert "title.notes.tsv.gz" not in h
    parsed = {r.fields[0]: r.fields for r in L.parse_lines(lines, SNAPSHOT_TABLES).collect()}
    assert parsed == {"tt1": ["tt1", None, "3"]}
    refused = {os.path.basename(r.file_path): r.reason for r in L.refused_lines(lines, SNAPSHOT_TABLES).collect()}
    assert refused == {"title.episode.tsv": "missing_key", "title.notes.tsv.gz": "unknown_dataset"}


def test_line_numbers_across_splits(spark):
    root = fresh_dir(spark)
    lines = ["tconst\taverageRating\tnumVotes"] + [f"tt{i}\t{i % 10}.0\t{i}" for i in range(5000)]
    _land(root, "landing/snapshot=2026-11-01/b/title.ratings.tsv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = L.read_landed_files(spark, root)
        assert got.rdd.getNumPartitions() > 5
        assert sorted((r.line_no, r.line) for r in got.collect()) == list(enumerate(lines, start=1))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


# -- merging ---------------------------------------------------------------------------------

TARGET = [("tt1", "5.7", "10"), ("tt2", "6.0", "20"), ("tt3", "7.0", "30"), ("tt5", "1.0", "1"),
          ("tt6", "4.0", "5"), ("tt7", None, "5")]
INCOMING = [("tt1", "5.7", "10", 1), ("tt2", "6.00", "20", 2), ("tt4", "8.0", "40", 3), ("tt5", "2.0", "2", 4),
            ("tt5", "3.0", "3", 5), ("tt6", None, "5", 6), ("tt7", "", "5", 7)]
RESULT = {"tt1": ("5.7", "10"), "tt2": ("6.00", "20"), "tt3": ("7.0", "30"), "tt4": ("8.0", "40"),
          "tt5": ("3.0", "3"), "tt6": (None, "5"), "tt7": (None, "5")}


def _stored(spark, rows):
    df = spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string")
    return df.withColumn("row_hash", row_hash(TITLE_RATINGS.columns))


def _incoming(spark):
    df = spark.createDataFrame(INCOMING, "tconst string, averageRating string, numVotes string, line_no long")
    return prepare_snapshot(df, TITLE_RATINGS).rows


def test_change_classes(spark):
    classes = {r.tconst: r.change_class
               for r in change_detection(_incoming(spark), _stored(spark, TARGET), ["tconst"]).collect()}
    assert classes == {"tt1": "unchanged", "tt2": "changed", "tt4": "new", "tt5": "changed", "tt6": "changed",
                       "tt7": "unchanged"}


def test_upsert_and_delta_agree(spark):
    target, incoming = _stored(spark, TARGET), _incoming(spark)
    full = {r.tconst: (r.averageRating, r.numVotes) for r in guarded_upsert(target, incoming, TITLE_RATINGS).collect()}
    assert full == RESULT
    delta = change_detection(incoming, target, ["tconst"]).filter(F.col("change_class") != "unchanged")
    applied = {r.tconst: (r.averageRating, r.numVotes) for r in apply_delta(target, delta, TITLE_RATINGS).collect()}
    assert applied == RESULT


def test_guard_keeps_row_with_forged_hash(spark):
    target = _stored(spark, [("tt1", "5.7", "10")])
    forged = spark.createDataFrame([("tt1", "9.9", "99")], "tconst string, averageRating string, numVotes string")
    forged = forged.withColumn("row_hash", F.lit(target.first().row_hash))
    r = guarded_upsert(target, forged, TITLE_RATINGS).first()
    assert (r.averageRating, r.numVotes) == ("5.7", "10")


# -- lists -----------------------------------------------------------------------------------

def test_genre_tokens(spark):
    cases = [("t1", "Drama"), ("t2", "Drama , Comedy"), ("t3", "A,B,C,D"), ("t4", "A,,B,C"), ("t5", "Drama,Drama"),
             ("t6", "News,Film-Noir"), ("t7", "Drama,\\N"), ("t8", None), ("t9", ""), ("t10", "\\N"), ("t11", ",")]
    df = spark.createDataFrame(cases, "tconst string, genres string")
    got = {}
    for r in split_explode(df, ["tconst"], "genres", 3).collect():
        got.setdefault(r.tconst, []).append((r.position, r.token))
    assert got == {"t1": [(1, "Drama")], "t2": [(1, "Drama"), (2, "Comedy")],
                   "t3": [(1, "A"), (2, "B"), (3, "C")], "t4": [(1, "A"), (3, "B")],
                   "t5": [(1, "Drama"), (2, "Drama")], "t6": [(1, "News"), (2, "Film-Noir")],
                   "t7": [(1, "Drama")]}


def _titles(spark, rows, day):
    cols = TITLE_BASICS.columns
    full = [(k, "movie", "T", "T", "0", "2000", None, "90", g) for k, g in rows]
    df = spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))
    return df.withColumn("line_no", F.monotonically_increasing_id()).withColumn("snapshot_date", F.lit(day))


def test_stable_ids_and_growing_bridge(spark):
    sync = SnapshotSync(spark, TableStore(spark, fresh_dir(spark)), lists=[GENRES])
    sync.reset([TITLE_BASICS])
    sync.apply(TITLE_BASICS, _titles(spark, [("tt1", "Drama"), ("tt2", "Comedy")], D1), D1)
    sync.apply(TITLE_BASICS, _titles(spark, [("tt1", "Action"), ("tt3", "drama")], D2), D2)
    dim = {r.genre_name: r.genre_id for r in sync.read_dimension(GENRES).collect()}
    assert dim == {"Comedy": 1, "Drama": 2, "Action": 3}
    pairs = {(r.tconst, r.genre_id) for r in sync.read_bridge(GENRES).collect()}
    assert pairs == {("tt1", 2), ("tt2", 1), ("tt1", 3), ("tt3", 2)}


def test_ids_are_dense_across_ranges(spark):
    names = spark.createDataFrame([(f"n{i:03d}",) for i in range(50)], "name string")
    ids = {r.name: r.id for r in assign_ids(names, "name", "id", 10, rows_per_range=7).collect()}
    assert ids == {f"n{i:03d}": 11 + i for i in range(50)}


# -- store and sync --------------------------------------------------------------------------

def _ratings(spark, rows, day):
    df = spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string, line_no long")
    return df.withColumn("snapshot_date", F.lit(day))


def test_repeat_snapshot_changes_nothing(spark):
    sync = SnapshotSync(spark, TableStore(spark, fresh_dir(spark)), lists=())
    sync.reset([TITLE_RATINGS])
    snap = _ratings(spark, INCOMING, D1)
    first = sync.apply(TITLE_RATINGS, snap, D1)
    again = sync.apply(TITLE_RATINGS, snap, D1)
    assert first.new == 6 and again.new == 0 and again.changed == 0 and again.version == first.version


def test_strict_mode_fails_before_writing(spark):
    sync = SnapshotSync(spark, TableStore(spark, fresh_dir(spark)), lists=(), strict=True)
    sync.reset([TITLE_RATINGS])
    with pytest.raises(ConstraintError):
        sync.apply(TITLE_RATINGS, _ratings(spark, [("tt1", "5.0", "1", 1), ("\\N", "1.0", "1", 2)], D1), D1)
    assert sync.read(TITLE_RATINGS).count() == 0


def test_failed_write_leaves_previous_version(spark):
    store = TableStore(spark, fresh_dir(spark))
    good = spark.createDataFrame([("a",)], "x string")
    store.write("t", good)
    bad = spark.range(10).select(F.when(F.col("id") == 5, F.raise_error(F.lit("boom"))).otherwise("b").alias("x"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert [r.x for r in store.read("t").collect()] == ["a"]
    store.write("t", spark.createDataFrame([("c",)], "x string"))
    assert [r.x for r in store.read("t").collect()] == ["c"]


def test_export_round_trip_and_refusal(spark):
    rows = _incoming(spark)
    path = os.path.join(fresh_dir(spark), "out")
    write_hashed_tsv(rows, TITLE_RATINGS, path)
    back = read_hashed_tsv(spark, path, TITLE_RATINGS.columns)
    norm = lambda df: sorted((r.tconst, r.averageRating, r.numVotes, bytes(r.row_hash)) for r in df.collect())
    assert norm(back) == norm(rows)
    with_tab = _stored(spark, [("tt1", "5\t7", "1")])
    with pytest.raises(Exception):
        write_hashed_tsv(with_tab, TITLE_RATINGS, os.path.join(fresh_dir(spark), "bad"))


def test_stopped_reset_keeps_the_old_rows(spark, monkeypatch):
    store = TableStore(spark, fresh_dir(spark))
    schema = "k string, v int"
    for i in range(3):
        store.append("g", spark.createDataFrame([(f"k{i}", i)], schema))
    rows = spark.createDataFrame([], schema).schema
    with monkeypatch.context() as m:
        m.setattr(store, "_save", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.reset("g", rows)
    store.append("g", spark.createDataFrame([("k3", 3)], schema))
    assert store.read_growing("g", rows).count() == 4
    store.reset("g", rows)
    assert store.read_growing("g", rows).count() == 0
    assert store.growing_row_count("g") == 0


def test_stopped_sync_can_be_repeated(spark, monkeypatch):
    # Two made-up titles; the run stops when it publishes the table, and the next run must find all genres.
    rows = [(f"tt{i}", "movie", "A", "A", "0", "2000", "\\N", "9", g, datetime.date(2026, 11, 1), i,
             datetime.datetime(2026, 11, 1)) for i, g in ((1, "Drama,News"), (2, "Comedy"))]
    snapshot = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in TITLE_BASICS.columns)
                                     + ", snapshot_date date, line_no long, landed_at timestamp")
    sync = SnapshotSync(spark, TableStore(spark, fresh_dir(spark)), lists=DEFAULT_LISTS, strict=False)
    sync.ensure([TITLE_BASICS])

    def stop(table, version):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(sync.store, "publish", stop)
        with pytest.raises(RuntimeError):
            sync.apply(TITLE_BASICS, snapshot, datetime.date(2026, 11, 1))
    assert sync.read(TITLE_BASICS).count() == 0
    step = sync.apply(TITLE_BASICS, snapshot, datetime.date(2026, 11, 1))
    # The first load writes its rows once: they are the change set and the first version.
    assert step.changes_path == sync.store.version_path(TITLE_BASICS.name, step.version)
    assert sync.read(TITLE_BASICS).count() == 2
    genres = next(x for x in DEFAULT_LISTS if x.column == "genres")
    assert sync.read_bridge(genres).count() == 3
    assert sync.read_dimension(genres).count() == 3


def test_file_without_header_line_is_refused(spark):
    # Made-up landed lines of a routed file whose first line is missing.
    rows = [("landing/snapshot=2026-11-01/b/title.ratings.tsv", 2, "tt1\t5.0\t3", datetime.datetime(2026, 11, 1))]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string, landed_at timestamp")
    assert L.parse_lines(lines, SNAPSHOT_TABLES).count() == 0
    counts = L.load_counts(lines, SNAPSHOT_TABLES).first()
    assert (counts.data_lines, counts.rejected, counts.accepted) == (1, 1, 0)


def test_file_without_snapshot_date_is_quarantined(spark):
    # Made-up files: one lacks the date in its path, and its rows must be counted as refused.
    root = fresh_dir(spark)
    rows = ["tconst\taverageRating\tnumVotes", "tt1\t5.0\t3", "tt2\t6.0\t4"]
    _land(root, "landing/snapshot=2026-11-01/b/title.ratings.tsv", rows)
    _land(root, "landing/undated/title.ratings.tsv", rows)
    store = TableStore(spark, fresh_dir(spark))
    sync, counts = build_from_lines(spark, L.read_landed_files(spark, root), store)
    assert [r.reason for r in store.read("quarantine").collect()] == ["missing_snapshot_date"]
    files = store.read("_file_counts").collect()
    assert sorted((r.rejected, r.accepted) for r in files) == [(0, 2), (2, 0)]
    assert sum(r.accepted for r in files) == sum(c.rows_read for c in counts) == 2


def test_strict_landing_refuses_a_file_without_its_key(spark):
    root = fresh_dir(spark)
    _land(root, "landing/snapshot=2026-11-01/b/title.ratings.tsv", ["averageRating\tnumVotes", "5.0\t3"])
    store = TableStore(spark, fresh_dir(spark))
    with pytest.raises(MissingKeyError):
        build_from_lines(spark, L.read_landed_files(spark, root), store, strict=True)
    assert not store.exists(TITLE_RATINGS.name)


def test_streamed_lists_equal_the_batch_run(spark):
    # Made-up titles in which a later line replaces an earlier one, delivered late, out of order and twice.
    first = _titles(spark, [("tt1", "Drama"), ("tt2", "News")], D1)
    fixed = _titles(spark, [("tt2", "Comedy")], D1).withColumn("line_no", F.lit(1 << 50))
    second = _titles(spark, [("tt1", "Action"), ("tt3", "drama")], D2)
    batch = SnapshotSync(spark, TableStore(spark, fresh_dir(spark)), lists=[GENRES])
    batch.reset([TITLE_BASICS])
    batch.apply_all(TITLE_BASICS, first.unionByName(fixed).unionByName(second))
    stream = snapshot_sync(spark, TableStore(spark, fresh_dir(spark)), lists=[GENRES])
    stream.ensure([TITLE_BASICS])
    bad = _titles(spark, [(None, "Drama")], D2)
    for number, rows in enumerate((second, first, bad, fixed, first)):
        stream.apply(TITLE_BASICS, rows, number)
    stream.apply(TITLE_BASICS, bad, 2)
    stream.complete(TITLE_BASICS)

    def content(df):
        return sorted(map(tuple, df.collect()))

    columns = [*TITLE_BASICS.columns, "row_hash"]
    assert content(stream.read(TITLE_BASICS).select(*columns).fillna("")) == content(batch.read(TITLE_BASICS).select(*columns).fillna(""))
    assert content(stream.lists.read_dimension(GENRES)) == content(batch.read_dimension(GENRES))
    assert content(stream.lists.read_bridge(GENRES)) == content(batch.read_bridge(GENRES))
    assert stream.rejects(TITLE_BASICS).count() == 1


def test_finished_snapshots_are_not_read_again(spark):
    # Made-up titles: the second snapshot has begun to arrive when the first one is finished.
    stream = snapshot_sync(spark, TableStore(spark, fresh_dir(spark)), lists=[GENRES])
    stream.ensure([TITLE_BASICS])
    stream.apply(TITLE_BASICS, _titles(spark, [("tt1", "Drama"), ("tt2", "News")], D1), "a")
    stream.apply(TITLE_BASICS, _titles(spark, [("tt1", "Action")], D2), "b")
    stream.complete(TITLE_BASICS, D1)
    assert {r.genre_name for r in stream.lists.read_dimension(GENRES).collect()} == {"Drama", "News"}
    assert [(r.tconst, r.snapshot_date) for r in stream.arrivals(TITLE_BASICS).collect()] == [("tt1", D2)]
    stream.apply(TITLE_BASICS, _titles(spark, [("tt1", "Late"), ("tt3", "Late")], D1), "c")
    assert {(r.tconst, r.genres) for r in stream.read(TITLE_BASICS).collect()} == {("tt1", "Action"), ("tt2", "News"), ("tt3", "Late")}
    stream.complete(TITLE_BASICS)
    assert stream.arrivals(TITLE_BASICS).count() == 0
    assert stream.read(TITLE_BASICS).count() == 3


def test_a_stream_completes_each_snapshot_once():
    calls = []

    class Recorder:
        def complete(self, spec, day):
            calls.append((spec.name, day))
    days = iter([None, D1, D1, D1, D2, D2])
    after_batch = completion(Recorder(), [TITLE_BASICS], lambda: next(days))
    for _ in range(6):
        after_batch()
    assert calls == [(TITLE_BASICS.name, D1), (TITLE_BASICS.name, D2)]


def test_landed_files_are_read_once(spark, monkeypatch):
    # A made-up plain file and a gzipped one; every frame that is written is looked at for scans of text.
    root = fresh_dir(spark)
    for name in ("title.ratings.tsv", "title.ratings.tsv.gz"):
        _land(root, f"landing/snapshot=2026-11-01/b/{name}", ["tconst\taverageRating\tnumVotes", "tt1\t5.0\t3"])
    scans, written = [], L.written

    def looked_at(df, label):
        scans.append(df._jdf.queryExecution().executedPlan().toString().count("Scan text"))
        return written(df, label)
    monkeypatch.setattr(L, "written", looked_at)
    lines = L.read_landed_files(spark, root)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert sum(scans) == 1 and "Scan text" not in plan
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(r.line_no for r in lines.collect()) == [1, 1, 2, 2]


def test_closed_versions_stay_as_written(spark):
    # Made-up changes of one rating.
    schema = "tconst string, averageRating string, numVotes string, row_hash string"
    versions = [opened_versions(spark.createDataFrame([("tt1", r, "1", r)], schema), TITLE_RATINGS, d)
                for r, d in (("5.0", D1), ("6.0", D2))]
    got = with_validity(versions[0].unionByName(versions[1]), TITLE_RATINGS).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.averageRating) for r in got] == [(D1, D2, "5.0"), (D2, None, "6.0")]
