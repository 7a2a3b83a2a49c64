"""Withdrawn snapshots and replayed rejects end in the tables of a sync that never saw the fault."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from snapsync.plans import correction_jobs as C
from snapsync.plans.sync import SnapshotSync, stored_keys_frame
from snapsync.plans.sync_jobs import incremental_sync, sources_in
from snapsync.presets import GENRES, NAME_BASICS, SNAPSHOT_TABLES, TITLE_BASICS, TITLE_RATINGS
from snapsync.sources.store import TableStore


def synced(spark, sources, specs):
    sync = SnapshotSync(spark, TableStore(spark, tempfile.mkdtemp(prefix="correct-")), lists=[GENRES])
    sync.reset(specs)
    sync.apply_tables({s.name: sources[s.name] for s in specs}, specs)
    return sync


def keys(sync, specs):
    return {tuple(r) for s in specs for r in stored_keys_frame(s, sync.read(s)).collect()}


@pytest.mark.parametrize("scale", ["odd"])
def test_withdrawal_equals_a_sync_without_the_snapshot(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = C.snapshot_withdrawal(spark, folder).collect()
    sources = {k: df.filter(F.col("snapshot_date") != F.lit("2026-11-08")) for k, df in sources_in(spark, folder).items()}
    expected = synced(spark, sources, SNAPSHOT_TABLES)
    assert {(r.table_name, r.row_key, r.row_hash) for r in rows if r.row_hash} == keys(expected, SNAPSHOT_TABLES)
    # Ids may differ, as the other sync never saw some names: pairs compare by title and number of genres.
    left = [r.row_key.split("\x1f")[0] for r in rows if r.table_name == GENRES.bridge and r.outcome == "kept"]
    assert sorted(left) == sorted(r.tconst for r in expected.read_bridge(GENRES).collect())
    assert {r.outcome for r in rows} >= {"kept", "reverted"}


def test_withdrawn_rows_are_reverted_or_removed(spark):
    # Made-up ratings: the second snapshot changes tt1 and tt4 and adds tt2; the third confirms tt4's change.
    days = ["2026-11-01", "2026-11-08", "2026-11-15"]
    rows = [("tt1", "5.0", 0), ("tt4", "5.0", 0), ("tt1", "6.0", 1), ("tt2", "6.0", 1), ("tt4", "6.0", 1), ("tt3", "7.0", 2), ("tt4", "6.0", 2)]
    df = spark.createDataFrame([(k, v, "1", i, days[d]) for i, (k, v, d) in enumerate(rows)],
                               "tconst string, averageRating string, numVotes string, line_no long, snapshot_date string"
                               ).withColumn("snapshot_date", F.to_date("snapshot_date"))
    sync = SnapshotSync(spark, TableStore(spark, tempfile.mkdtemp(prefix="correct-")), lists=())
    sync.reset([TITLE_RATINGS])
    counts = sync.apply_all(TITLE_RATINGS, df)
    for _ in range(2):  # the second withdrawal changes nothing
        changed = C.withdraw_snapshot(sync, TITLE_RATINGS, df, counts, counts[1].snapshot_date)
        stored = {r.tconst: r.row_hash for r in sync.read(TITLE_RATINGS).collect()}
        assert {r.tconst: r.hash_after for r in changed.collect()} == {"tt1": stored["tt1"], "tt2": None, "tt4": stored["tt4"]}
        assert {(r.tconst, r.averageRating) for r in sync.read(TITLE_RATINGS).collect()} == {("tt1", "5.0"), ("tt3", "7.0"), ("tt4", "6.0")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_a_sync_with_wide_columns(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    specs = [C.widened(TITLE_BASICS, ["primaryTitle", "originalTitle"]), C.widened(NAME_BASICS, ["primaryName"])]
    rows = C.rejects_replay(spark, folder).collect()
    assert {(r.table_name, r.row_key, r.row_hash) for r in rows} == keys(synced(spark, sources_in(spark, folder), specs), specs)
    assert any(r.replayed for r in rows)


def test_replay_needs_only_titles_and_persons(spark, data_dir, tmp_path):
    for name in ("title_basics", "name_basics"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(data_dir, "odd", f"{name}.parquet"))
    assert {r.table_name for r in C.rejects_replay(spark, str(tmp_path)).collect()} == {"title_basics", "name_basics"}
