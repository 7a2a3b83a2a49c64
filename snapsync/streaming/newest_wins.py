"""Order-insensitive merging of snapshot rows that arrive in any order and batch size.

The batch sync applies whole snapshots in date order.  A stream cannot wait
for a snapshot to be complete: rows of an older snapshot may land after
rows of a newer one, and re-delivered files arrive twice.  Here every row
carries a *stamp*: its snapshot date and its place in file order.  A batch
only appends its valid rows to the table's arrivals; reading the table takes
the row with the largest stamp of each key.  That is the row the batch sync
ends with, whatever the arrival order, and rows applied twice change nothing.

``complete`` is called when all files of a snapshot have arrived.  It extends
dimensions and bridges, which only grow and so must not see a row that a
later line of the same snapshot replaces, from the snapshot's final rows.
Then it folds those rows into the keyed table, one row per key, and reading
the table no longer looks at them: arrivals hold open snapshots only.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import row_hash
from ..operators.merge import last_row_wins
from ..plans.prepare import VIOLATIONS, clean_snapshot, flag_violations
from ..plans.sync import SnapshotSync, snapshot_dates
from ..sources import fs
from ..sources.store import TableStore
from ..spec import HASH_COLUMN, ListSpec, TableSpec



class NewestWinsSync:
    """Applies batches of snapshot rows (any dates, any order); ``stamp`` starts with the snapshot date."""

    def __init__(self, spark: SparkSession, store: TableStore, stamp: Sequence[str],
                 stamp_types: Sequence[T.DataType], lists: Sequence[ListSpec] = ()):
        self.spark = spark
        self.store = store
        self.stamp = tuple(stamp)
        self.stamp_fields = [T.StructField(c, t, True) for c, t in zip(stamp, stamp_types)]
        # List normalization is shared with the batch sync: it reads and grows the same tables.
        self.lists = SnapshotSync(spark, store, lists=lists)

    def schema(self, spec: TableSpec) -> T.StructType:
        return T.StructType(spec.stored_schema().fields + self.stamp_fields)

    def ensure(self, specs: Sequence[TableSpec]) -> None:
        for spec in specs:
            for table in (spec.name, self.arrivals_table(spec)):
                if not self.store.exists(table):
                    self.store.reset(table, self.schema(spec))
        self.lists.ensure(specs)

    @staticmethod
    def arrivals_table(spec: TableSpec) -> str:
        return f"{spec.name}_arrivals"

    def _folded_mark(self, spec: TableSpec, version: int) -> str:
        """The file that says up to which segment of the arrivals a version of the keyed table holds them."""
        return f"{self.store.table_path(spec.name)}/_FOLDED-v{version:06d}"

    def folded_segments(self, spec: TableSpec) -> int:
        mark = self._folded_mark(spec, self.store.current_version(spec.name))
        return int(fs.read_text(self.spark, mark)) if fs.exists(self.spark, mark) else 0

    def arrivals(self, spec: TableSpec) -> DataFrame:
        """Rows that no finished snapshot has taken into the keyed table yet, with their stamp."""
        return self.store.read_growing(self.arrivals_table(spec), self.schema(spec), after=self.folded_segments(spec))

    def _newest(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        columns = [*spec.columns, HASH_COLUMN]
        return last_row_wins(rows, spec.key, self.stamp, columns).select(*columns, *self.stamp)

    def read(self, spec: TableSpec) -> DataFrame:
        """The table as it stands: the newest row of each key."""
        keyed = self.store.read(spec.name, self.schema(spec))
        if self.store.current_version(self.arrivals_table(spec)) <= self.folded_segments(spec):
            return keyed  # every arrival is folded, so it has one row per key
        return self._newest(spec, keyed.unionByName(self.arrivals(spec)))

    def rejects(self, spec: TableSpec) -> DataFrame:
        """Rows that broke a key or width constraint, with their stamp."""
        return self.store.read_batches(f"{spec.name}_rejects",
                                       T.StructType(spec.source_schema().fields + self.stamp_fields))

    def apply(self, spec: TableSpec, rows: DataFrame, batch: int | str) -> int:
        """Append the valid rows of one batch (declared columns plus the stamp); returns how many it kept.

        ``batch`` names it among all batches of this store; a batch applied again replaces its rejects.
        """
        seen = Observation(f"stream_{spec.name}_{uuid.uuid4().hex[:10]}")
        flagged = flag_violations(clean_snapshot(rows, spec, self.stamp), spec)
        counted = flagged.observe(seen, F.count(F.when(F.size(VIOLATIONS) > 0, 1)).alias("rejected"))
        valid = counted.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
        # One row per key and snapshot: lists need the final rows of every snapshot.
        date, *place = self.stamp
        latest = last_row_wins(valid, (date, *spec.key), place, (date, *spec.columns))
        kept = latest.withColumn(HASH_COLUMN, row_hash(spec.columns)).select(*self.schema(spec).fieldNames())
        version = self.store.append(self.arrivals_table(spec), kept)
        if seen.get["rejected"]:
            self.store.write_batch(f"{spec.name}_rejects", str(batch),
                                   flagged.filter(F.size(VIOLATIONS) > 0).drop(VIOLATIONS))
        return self.store.row_count(self.arrivals_table(spec), version)

    def complete(self, spec: TableSpec, through=None) -> None:
        """Take in the snapshots up to the date ``through`` (all by default), whose files have all arrived.

        A row that still comes later for such a snapshot is merged by its stamp like any other, and its list
        is taken in by the next call.  A stopped call can be repeated: lists do not add what they hold, and rows
        that are both folded and among the arrivals count once.
        """
        arrivals, date = self.arrivals(spec), F.col(self.stamp[0])
        last_segment = self.store.current_version(self.arrivals_table(spec))
        arrived = snapshot_dates(arrivals, self.stamp[0])
        days = [d for d in arrived if through is None or d <= through]
        if not days:
            return
        if any(ls.table == spec.name for ls in self.lists.lists):
            for day in days:
                self.lists.extend_lists(spec, self._newest(spec, arrivals.filter(date == F.lit(day))))
        finished = date <= F.lit(days[-1])
        # Rows of open snapshots move to a new segment before the keyed table lets go of the old ones.
        if len(days) < len(arrived):
            self.store.append(self.arrivals_table(spec), arrivals.filter(~finished))
        keyed = self.store.read(spec.name, self.schema(spec)).unionByName(arrivals.filter(finished))
        version = self.store.next_version(spec.name)
        fs.write_text(self.spark, self._folded_mark(spec, version), str(last_segment))
        self.store.write(spec.name, self._newest(spec, keyed), key=spec.key, version=version)
