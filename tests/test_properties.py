"""Properties of the sync against a brute-force model, on generated snapshots.

Rows are generated for the test: short keys and values drawn from a small
alphabet, with null markers, empty strings, repeated keys and over-long values.
"""

from __future__ import annotations

import datetime
import random
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapsync.functions.hashing import hash_hex
from snapsync.plans.sync import SnapshotSync
from snapsync.presets import TITLE_RATINGS
from snapsync.sources.store import TableStore
from snapsync.streaming.newest_wins import NewestWinsSync
from pyspark.sql import types as T

DATES = [datetime.date(2026, 11, 1), datetime.date(2026, 11, 8), datetime.date(2026, 11, 15)]
cell = st.sampled_from(["1", "2", "7.5", "", "\\N", " 1", "123456789", None])
key = st.sampled_from(["tt1", "tt2", "tt3", "tt4", "", "\\N", "tt0000000001x"])
row = st.tuples(key, cell, cell)
snapshots = st.lists(st.lists(row, max_size=12), min_size=1, max_size=3)


def model(snaps):
    """Apply snapshots in order: collapse missing, reject, last line wins, upsert by value."""
    def clean(v):
        return None if v in (None, "", "\\N") else v
    stored = {}
    for snap in snaps:
        latest = {}
        for line_no, (k, a, b) in enumerate(snap, start=1):
            k, a, b = clean(k), clean(a), clean(b)
            if k is None or len(k) > 12 or (a is not None and len(a) > 8) or (b is not None and len(b) > 16):
                continue
            latest[k] = (a, b)
        stored.update(latest)
    return stored


def frames(spark, snaps):
    rows = [(k, a, b, i, DATES[d]) for d, snap in enumerate(snaps) for i, (k, a, b) in enumerate(snap, start=1)]
    return spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string, line_no long, "
                                       "snapshot_date date")


def as_dict(df):
    return {r.tconst: (r.averageRating, r.numVotes) for r in df.collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snaps=snapshots, seed=st.integers(0, 10**6))
def test_sync_matches_model_and_is_idempotent(spark, snaps, seed):
    df = frames(spark, snaps)
    sync = SnapshotSync(spark, TableStore(spark, tempfile.mkdtemp(prefix="prop-")), lists=())
    sync.reset([TITLE_RATINGS])
    dates = DATES[:len(snaps)]
    sync.apply_all(TITLE_RATINGS, df, dates)
    stored = sync.read(TITLE_RATINGS)
    assert as_dict(stored) == model(snaps)
    assert stored.groupBy("tconst").count().filter("count > 1").count() == 0
    before = sync.store.current_version(TITLE_RATINGS.name)
    again = sync.apply(TITLE_RATINGS, df.filter(F.col("snapshot_date") == F.lit(dates[-1])), dates[-1])
    assert again.new == 0 and again.changed == 0
    assert sync.store.current_version(TITLE_RATINGS.name) == before

    # Newest-wins streaming merge: any arrival order and batching ends in the same table.
    stream = NewestWinsSync(spark, TableStore(spark, tempfile.mkdtemp(prefix="prop-")),
                            ("snapshot_date", "line_no"), (T.DateType(), T.LongType()))
    stream.ensure([TITLE_RATINGS])
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    cut = random.Random(seed + 1).randint(0, len(rows))
    for batch, part in ((0, rows[:cut]), (1, rows[cut:]), (0, rows[:cut])):  # the first one is replayed
        if part:
            stream.apply(TITLE_RATINGS, spark.createDataFrame(part, df.schema), batch)
            stream.complete(TITLE_RATINGS, random.Random(seed).choice(DATES))
    streamed = stream.read(TITLE_RATINGS)
    assert as_dict(streamed) == model(snaps)
    hashes = lambda d: {r.tconst: r.h for r in d.select("tconst", hash_hex(F.col("row_hash")).alias("h")).collect()}
    assert hashes(streamed) == hashes(stored)
