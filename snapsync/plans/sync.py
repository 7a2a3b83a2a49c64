"""Keeping keyed tables in step with full snapshots (first load and weekly syncs).

One snapshot of one table is applied in at most three Spark jobs:

1. **change set**: clean every row, drop rows breaking a key or width
   constraint (counting rows read and refused on the way), keep the last row
   per key, fingerprint it, join key and hash of the stored version and write
   only new and changed rows;
2. **rejects**, only when rows were refused: write them with their reasons to
   the table's rejects folder (strict mode then fails before the table is
   written);
3. **version**, only when the change set is not empty: write the next version
   as stored rows not in the change set plus the change set.  The change set
   is usually small, so its keys are broadcast by size and the stored table is
   scanned, not shuffled.  The change set of a first load is the whole table:
   it is written as version 1 and published after the lists, so its rows are
   written once.

List columns (genres, professions, people) are then extended from the change
set only: an unchanged row already contributed its tokens and pairs when it
was stored, and ids never change, so this equals re-tokenising every stored
row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import hash_hex
from ..operators.merge import CHANGED, NEW, UNCHANGED, apply_delta, change_detection
from ..operators.normalize import (bridge_pairs, fresh_classes, new_bridge_rows, new_dimension_rows,
                                   split_explode)
from ..presets import DEFAULT_LISTS, SNAPSHOT_TABLES
from ..sources import fs
from ..sources.store import TableStore
from ..spec import HASH_COLUMN, ListSpec, TableSpec
from .prepare import VIOLATIONS, dedupe_and_hash, prepare_snapshot


class ConstraintError(ValueError):
    """Raised in strict mode when a snapshot holds rows that break a constraint."""


@dataclass
class StepCounts:
    """What one merge saw: the row counts of one table and snapshot."""

    table_name: str
    snapshot_date: object
    rows_read: int
    rejected: int
    accepted_keys: int
    new: int
    changed: int
    unchanged: int
    kept_absent: int
    stored_rows: int
    version: int
    changes_path: str = ""
    rejects_path: str = ""


STEP_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rejected", T.LongType()),
    T.StructField("accepted_keys", T.LongType()), T.StructField("new", T.LongType()),
    T.StructField("changed", T.LongType()), T.StructField("unchanged", T.LongType()),
    T.StructField("kept_absent", T.LongType()), T.StructField("stored_rows", T.LongType()),
    T.StructField("version", T.LongType()),
])

# Per table and snapshot: rows read, rejected and stored, new, changed and unchanged keys.
LOAD_REPORT = "_load_report"


def snapshot_dates(df: DataFrame, col: str = "snapshot_date") -> list:
    """The distinct snapshot dates, oldest first (a tiny aggregate)."""
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]


def stored_hex(df: DataFrame, spec: TableSpec) -> DataFrame:
    """A stored table with its digest as 16 hex digits, the output form of queries."""
    return df.select(*spec.columns, hash_hex(F.col(HASH_COLUMN)).alias(HASH_COLUMN))


class SnapshotSync:
    """Applies snapshots of keyed tables to a ``TableStore``.

    ``strict`` fails a snapshot (before its table is written) when any row
    breaks a constraint; otherwise such rows go to ``<table>/_rejects``.
    ``before_pairs`` is called with the list, its dimension and the snapshot date each time a dimension
    has grown as far as a snapshot needs, before any bridge row uses its new ids.
    """

    def __init__(self, spark: SparkSession, store: TableStore, lists: Sequence[ListSpec] = DEFAULT_LISTS,
                 strict: bool = False, order: Sequence[str] = ("line_no",),
                 before_pairs: Callable[[ListSpec, DataFrame, Any], None] | None = None):
        self.spark = spark
        self.store = store
        self.lists = tuple(lists)
        self.strict = strict
        self.order = tuple(order)
        self.before_pairs = before_pairs

    # -- tables ---------------------------------------------------------------------------

    def reset(self, specs: Iterable[TableSpec] = SNAPSHOT_TABLES) -> None:
        """Drop and recreate the keyed tables and the dimension and bridge tables, empty."""
        for spec in specs:
            self.store.reset(spec.name, spec.stored_schema())
            for ls in self._lists_of(spec):
                if ls.dimension:
                    self.store.reset(ls.dimension, ls.dimension_schema())
                self.store.reset(ls.bridge, ls.bridge_schema())

    def ensure(self, specs: Iterable[TableSpec] = SNAPSHOT_TABLES) -> None:
        """Create the tables that do not exist yet; existing ones are left alone."""
        for spec in specs:
            if not self.store.exists(spec.name):
                self.store.reset(spec.name, spec.stored_schema())
            for ls in self._lists_of(spec):
                if ls.dimension and not self.store.exists(ls.dimension):
                    self.store.reset(ls.dimension, ls.dimension_schema())
                if not self.store.exists(ls.bridge):
                    self.store.reset(ls.bridge, ls.bridge_schema())

    def read(self, spec: TableSpec) -> DataFrame:
        return self.store.read(spec.name, spec.stored_schema()).select(*spec.columns, HASH_COLUMN)

    def changes(self, spec: TableSpec, counts: Sequence[StepCounts]) -> DataFrame:
        """The change sets written by ``counts``' steps, with their snapshot_date."""
        frames = [self.spark.read.parquet(c.changes_path)
                      .withColumn("snapshot_date", F.lit(c.snapshot_date).cast("date"))
                  for c in counts if c.table_name == spec.name]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def rejects(self, spec: TableSpec, counts: Sequence[StepCounts]) -> DataFrame:
        """The rejected rows written by ``counts``' steps, with their snapshot_date."""
        frames = [self.spark.read.parquet(c.rejects_path)
                      .withColumn("snapshot_date", F.lit(c.snapshot_date).cast("date"))
                  for c in counts if c.table_name == spec.name and c.rejected]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_dimension(self, ls: ListSpec) -> DataFrame:
        return self.store.read_growing(ls.dimension, ls.dimension_schema())

    def read_bridge(self, ls: ListSpec) -> DataFrame:
        return self.store.read_growing(ls.bridge, ls.bridge_schema())

    def _lists_of(self, spec: TableSpec) -> list[ListSpec]:
        return [ls for ls in self.lists if ls.table == spec.name]

    # -- one snapshot ---------------------------------------------------------------------

    def apply(self, spec: TableSpec, snapshot: DataFrame, snapshot_date) -> StepCounts:
        """Apply one whole snapshot of ``spec`` (rows of that snapshot only)."""
        step = uuid.uuid4().hex[:10]
        prepared = prepare_snapshot(snapshot, spec, self.order)

        # Job 1: the change set against the stored version; rows read and refused are counted
        # on the way, so a clean snapshot is scanned once.
        seen = Observation(f"read_{spec.name}_{step}")
        flagged = prepared.flagged.observe(
            seen, F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.size(VIOLATIONS) > 0, 1)).alias("rejected"))
        valid = flagged.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
        rows = dedupe_and_hash(valid, spec, self.order)
        target = self.read(spec)
        stored_before = self.store.row_count(spec.name)
        if stored_before == 0:
            classified = rows.withColumn("change_class", F.lit(NEW))
        else:
            classified = change_detection(rows, target, spec.key)
        seen_delta = Observation(f"delta_{spec.name}_{step}")
        classified = classified.observe(
            seen_delta, F.count(F.lit(1)).alias("accepted_keys"),
            F.count(F.when(F.col("change_class") == NEW, 1)).alias("new"),
            F.count(F.when(F.col("change_class") == CHANGED, 1)).alias("changed"),
            F.count(F.when(F.col("change_class") == UNCHANGED, 1)).alias("unchanged"))
        changes = classified.filter(F.col("change_class") != UNCHANGED).select(*spec.columns, HASH_COLUMN, "change_class")
        first_version = None
        if stored_before:
            delta_path = self.store.append_path(spec.name, f"_changes/snapshot_date={snapshot_date}/step={step}")
            changes.write.mode("errorifexists").parquet(delta_path)
        else:
            first_version = self.store.write(spec.name, changes, key=spec.key, publish=False)
            delta_path = self.store.version_path(spec.name, first_version)
        d = seen_delta.get
        read_counts = seen.get

        # Job 2, only when rows were refused: write them with their reasons.
        rejects_path = self.store.append_path(spec.name, f"_rejects/snapshot_date={snapshot_date}/step={step}")
        if read_counts["rejected"] > 0:
            rejects = (prepared.rejects
                       .select(*spec.columns, *self.order, F.explode(VIOLATIONS).alias("_v"))
                       .select(*spec.columns, *self.order, "_v.column_name", "_v.violation"))
            rejects.write.mode("errorifexists").parquet(rejects_path)
            if self.strict:
                raise ConstraintError(f"{spec.name} {snapshot_date}: {read_counts['rejected']} rows break "
                                      f"a key or width constraint; see {rejects_path}")

        # Job 3: the next version, only when something changed.
        version = self.store.current_version(spec.name)
        stored_after = stored_before
        if d["new"] + d["changed"] > 0:
            delta = self.spark.read.parquet(delta_path)
            # Lists first: a run that stops before the version is published finds the same changes again,
            # and what the lists hold already is not added twice.
            self.extend_lists(spec, delta, snapshot_date)
            if stored_before:
                version = self.store.write(spec.name, apply_delta(target, delta, spec), key=spec.key, publish=False)
            else:
                version = first_version
            self.store.publish(spec.name, version)
            stored_after = stored_before + d["new"]

        return StepCounts(
            table_name=spec.name, snapshot_date=snapshot_date,
            rows_read=read_counts["rows_read"], rejected=read_counts["rejected"],
            accepted_keys=d["accepted_keys"], new=d["new"], changed=d["changed"], unchanged=d["unchanged"],
            kept_absent=stored_before - d["changed"] - d["unchanged"], stored_rows=stored_after,
            version=version, changes_path=delta_path, rejects_path=rejects_path)

    def repair_lists(self, spec: TableSpec) -> None:
        """Extend dimensions and bridges from every stored row, changed or not; a second repair adds nothing."""
        self.extend_lists(spec, self.read(spec))

    def extend_lists(self, spec: TableSpec, changed_rows: DataFrame, snapshot_date=None) -> None:
        """Grow dimensions first, then bridges, from the rows this step inserted or replaced."""
        for ls in self._lists_of(spec):
            owner = ls.owner
            tokens = split_explode(changed_rows, [owner], ls.column, ls.max_tokens)
            dimension = None
            if ls.dimension:
                dimension = self.read_dimension(ls)
                fresh = fresh_classes(dimension, tokens, ls, owner)
                n_fresh = fresh.count()
                if n_fresh:
                    # Ids are dense from 1, so the largest stored id is the stored row count.
                    start = self.store.growing_row_count(ls.dimension)
                    rows = new_dimension_rows(dimension, tokens, ls, owner, start=start, n=n_fresh)
                    self.store.append(ls.dimension, rows)
                    dimension = self.read_dimension(ls)
                if self.before_pairs:
                    self.before_pairs(ls, dimension, snapshot_date)
            pairs = bridge_pairs(tokens, owner, ls, dimension)
            fresh_pairs = new_bridge_rows(self.read_bridge(ls), pairs)
            self._append_nonempty(ls.bridge, fresh_pairs)

    def _append_nonempty(self, table: str, rows: DataFrame) -> None:
        v = self.store.append(table, rows)
        if self.store.row_count(table, v) == 0:
            fs.delete_own(self.spark, self.store.version_path(table, v))

    # -- many snapshots -------------------------------------------------------------------

    def apply_all(self, spec: TableSpec, snapshots: DataFrame, dates: Sequence | None = None,
                  date_col: str = "snapshot_date") -> list[StepCounts]:
        """Apply every snapshot of ``snapshots`` in date order."""
        dates = snapshot_dates(snapshots, date_col) if dates is None else dates
        return [self.apply(spec, snapshots.filter(F.col(date_col) == F.lit(d)), d) for d in dates]

    def apply_tables(self, sources: dict[str, DataFrame], specs: Sequence[TableSpec] = SNAPSHOT_TABLES,
                     dates: Sequence | None = None, workers: int = 6) -> list[StepCounts]:
        """Apply the snapshots of several tables; tables run concurrently, dates in order."""
        def run(spec):
            return self.apply_all(spec, sources[spec.name], dates)
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(specs)))) as pool:
            results = list(pool.map(run, specs))
        return [c for r in results for c in r]

    def counts_frame(self, counts: Sequence[StepCounts]) -> DataFrame:
        names = STEP_SCHEMA.fieldNames()
        rows = [{k: v for k, v in asdict(c).items() if k in names} for c in counts]
        return self.spark.createDataFrame(rows, STEP_SCHEMA)


def stored_keys_frame(spec: TableSpec, df: DataFrame) -> DataFrame:
    """table_name, row_key (key values joined by U+001F), row_hash hex: the build output form."""
    return df.select(F.lit(spec.name).alias("table_name"),
                     F.concat_ws("\x1f", *[F.col(k) for k in spec.key]).alias("row_key"),
                     hash_hex(F.col(HASH_COLUMN)).alias(HASH_COLUMN))
