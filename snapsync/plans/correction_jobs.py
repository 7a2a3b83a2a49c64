"""Corrections of stored tables: taking a faulty snapshot back, and loading refused rows that a wider column takes."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import hash_hex
from ..operators.merge import apply_delta, last_row_wins
from ..operators.normalize import bridge_pairs, split_explode
from ..operators.quality import row_key
from ..presets import GENRES, NAME_BASICS, SNAPSHOT_TABLES, TEXT_BYTES, TITLE_BASICS
from ..session import written
from ..sources.catalog import read_table
from ..spec import HASH_COLUMN, TableSpec
from .prepare import VIOLATIONS, clean_snapshot, dedupe_and_hash, flag_violations, prepare_snapshots
from .sync import SnapshotSync, StepCounts
from .sync_jobs import run_build, sources_in

STAMP = ("snapshot_date", "line_no")


# -- taking a snapshot back -----------------------------------------------------------------------

def withdraw_snapshot(sync: SnapshotSync, spec: TableSpec, snapshots: DataFrame, counts: Sequence[StepCounts], day) -> DataFrame:
    """Store ``spec`` as if the snapshot of ``day`` had never been applied; returns the keys it had changed, with the
    hash stored for them now as ``hash_after`` (null: the row is gone).

    Only those keys can differ.  Their rows are worked out anew from the other snapshots that ``snapshots``
    holds; all other rows are carried over.  The bridges lose the pairs that only the withdrawn rows gave;
    dimensions keep every id.  Bridges are written before the table is published, and a repeated call
    gives the same tables, so a stopped one can be run again.
    """
    steps = [c for c in counts if c.table_name == spec.name and c.snapshot_date == day]
    if not steps:
        return sync.read(spec).select(*spec.key, F.col(HASH_COLUMN).alias("hash_after")).limit(0)
    changed = sync.changes(spec, steps).select(*spec.key).distinct()
    others = snapshots.filter(F.col("snapshot_date") != F.lit(day)).join(changed, list(spec.key), "left_semi")
    rows = written(prepare_snapshots(others, spec), f"{spec.name}-other-snapshots")
    final = last_row_wins(rows, spec.key, ["snapshot_date"], [*spec.columns, HASH_COLUMN]).select(*spec.columns, HASH_COLUMN)
    kept = sync.read(spec).join(changed, list(spec.key), "left_anti")
    version = sync.store.write(spec.name, kept.unionByName(final), key=spec.key, publish=False)
    for ls in sync.lists:
        if ls.table == spec.name:
            tokens = split_explode(rows, [ls.owner], ls.column, ls.max_tokens)
            pairs = bridge_pairs(tokens, ls.owner, ls, sync.read_dimension(ls) if ls.dimension else None)
            untouched = sync.read_bridge(ls).join(changed.toDF(ls.owner), ls.owner, "left_anti")
            sync.store.replace_growing(ls.bridge, untouched.unionByName(pairs))
    sync.store.publish(spec.name, version)
    return changed.join(final.select(*spec.key, F.col(HASH_COLUMN).alias("hash_after")), list(spec.key), "left")


def snapshot_withdrawal(spark: SparkSession, folder: str, day: str = "2026-11-08") -> DataFrame:
    """What became of every row of seven tables when one snapshot was taken back after all had been applied:
    kept, reverted (with another hash) or removed."""
    sync, counts = run_build(spark, folder, "snapshot_withdrawal", later_dates=True, layouts=False)
    sources = sources_in(spark, folder)
    day = next((c.snapshot_date for c in counts if str(c.snapshot_date) == day), None)
    pairs = sync.read_bridge(GENRES)

    def withdrawn(spec: TableSpec) -> DataFrame:
        before = sync.read(spec)
        changed = withdraw_snapshot(sync, spec, sources[spec.name], counts, day).withColumn("touched", F.lit(True))
        # All other rows are as they were, so the table stored afterwards is not read.
        after = F.when(F.col("touched"), F.col("hash_after")).otherwise(F.col(HASH_COLUMN))
        outcome = F.when(after.isNull(), "removed").when(after != F.col(HASH_COLUMN), "reverted").otherwise("kept")
        return before.select(*spec.key, HASH_COLUMN).join(changed, list(spec.key), "left").select(
            F.lit(spec.name).alias("table_name"), row_key(spec).alias("row_key"), outcome.alias("outcome"),
            hash_hex(after).alias(HASH_COLUMN))

    with ThreadPoolExecutor(max_workers=len(SNAPSHOT_TABLES)) as pool:  # the tables do not depend on each other
        frames = list(pool.map(withdrawn, SNAPSHOT_TABLES))
    left = sync.read_bridge(GENRES).withColumn("_left", F.lit(True))
    frames.append(pairs.join(left, pairs.columns, "left").select(
        F.lit(GENRES.bridge), F.concat_ws("\x1f", *pairs.columns),
        F.when(F.col("_left"), "kept").otherwise("removed"), F.lit(None).cast("string")))
    return reduce(DataFrame.union, frames)


# -- loading refused rows -------------------------------------------------------------------------

def widened(spec: TableSpec, columns: Sequence[str], byte_width: int = TEXT_BYTES) -> TableSpec:
    """``spec`` with some columns limited to ``byte_width`` UTF-8 bytes only."""
    return replace(spec, widths={c: n for c, n in spec.widths.items() if c not in columns},
                   byte_widths={**spec.byte_widths, **dict.fromkeys(columns, byte_width)})


REJECTS_LEFT = "rejects_left"


def replay_rejects(sync: SnapshotSync, spec: TableSpec, snapshots: DataFrame, rejects: DataFrame) -> DataFrame:
    """Store the refused rows that ``spec``, now with wider columns, accepts; returns the stored ones.

    A row becomes the stored one of its key unless another valid row of that key comes from a later
    snapshot, or from a later line of the same one.  Those rows are looked for in ``snapshots``, for the replayed
    keys only.  Rows that still fail are written to the table ``<name>_rejects_left``.  A second replay finds every
    row stored and changes nothing.
    """
    refused = rejects.select(*spec.columns, *STAMP).distinct()
    flagged = written(flag_violations(clean_snapshot(refused, spec, STAMP), spec), f"{spec.name}-rechecked")
    fits = F.size(VIOLATIONS) == 0
    keys = flagged.filter(fits).select(*spec.key).distinct()
    valid = flag_violations(clean_snapshot(snapshots.join(keys, list(spec.key), "left_semi"), spec, STAMP), spec).filter(fits)
    newest = dedupe_and_hash(valid.drop(VIOLATIONS), spec, STAMP, keep_order=True)
    replayed = newest.join(flagged.filter(fits).select(*spec.key, *STAMP).distinct(), [*spec.key, *STAMP], "left_semi")
    replayed = written(replayed.select(*spec.columns, HASH_COLUMN), f"{spec.name}-replayed")
    stored = sync.read(spec)
    changes = replayed.join(stored, [*spec.key, HASH_COLUMN], "left_anti").select(*spec.columns, HASH_COLUMN)
    if not changes.isEmpty():
        sync.extend_lists(spec, changes)
        sync.store.write(spec.name, apply_delta(stored, changes, spec), key=spec.key)
    sync.store.write(f"{spec.name}_{REJECTS_LEFT}", flagged.filter(~fits).select(*spec.columns, *STAMP))
    return replayed


def rejects_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and persons stored after their name columns were widened and the refused rows loaded again."""
    specs = (TITLE_BASICS, NAME_BASICS)
    sync, counts = run_build(spark, folder, "rejects_replay", later_dates=True, layouts=False, specs=specs)
    sources = {s.name: read_table(spark, folder, s.name) for s in specs}
    frames = []
    for spec in (widened(TITLE_BASICS, ["primaryTitle", "originalTitle"]), widened(NAME_BASICS, ["primaryName"])):
        if any(c.rejected for c in counts if c.table_name == spec.name):
            replayed = replay_rejects(sync, spec, sources[spec.name], sync.rejects(spec, counts))
        else:
            replayed = sync.read(spec).limit(0)
        keys = replayed.select(*spec.key).withColumn("replayed", F.lit(True))
        frames.append(sync.read(spec).join(keys, list(spec.key), "left").select(
            F.lit(spec.name).alias("table_name"), row_key(spec).alias("row_key"), hash_hex(F.col(HASH_COLUMN)).alias(HASH_COLUMN),
            F.coalesce("replayed", F.lit(False)).alias("replayed")))
    return frames[0].union(frames[1])
