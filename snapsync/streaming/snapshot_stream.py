"""Streaming sync of snapshot rows that land as files (Parquet batches of one table).

Each table's landing folder is read with Structured Streaming's file source,
a bounded number of files per micro-batch; ``foreachBatch`` appends the batch
to the stamped stored table (``NewestWinsSync``).  Progress is kept in the
checkpoint folder, so a restarted query picks up only files it has not
committed, and a replayed batch is harmless because rows stored twice count once.
"""

from __future__ import annotations

import datetime
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..presets import DEFAULT_LISTS
from ..sources.catalog import landed_schema
from ..sources.store import TableStore
from ..spec import TableSpec
from .newest_wins import NewestWinsSync

STAMP = ("snapshot_date", "line_no")
STAMP_TYPES = (T.DateType(), T.LongType())


def snapshot_sync(spark: SparkSession, store: TableStore, lists=DEFAULT_LISTS) -> NewestWinsSync:
    return NewestWinsSync(spark, store, STAMP, STAMP_TYPES, lists)


# Asked after every batch: the last date up to which all files of all snapshots have arrived, if any.
Finished = Callable[[], datetime.date | None]


def completion(sync: NewestWinsSync, specs: Sequence[TableSpec], finished: Finished) -> Callable[[], None]:
    """What a stream calls after every batch: it takes snapshots in once ``finished`` names a later date than before.

    Completing rewrites the keyed tables, so it is done per snapshot and not per batch.  Rows that come late for a
    completed snapshot count at once and are folded with the next one.
    """
    done = None

    def after_batch() -> None:
        nonlocal done
        day = finished()
        if day and (done is None or day > done):
            for spec in specs:
                sync.complete(spec, day)
            done = day
    return after_batch


def batch_name(checkpoint: str, batch_id: int) -> str:
    """A name for a batch that a replay repeats and no other stream uses."""
    return f"{zlib.crc32(checkpoint.encode()):08x}-{batch_id}"


def start_table_stream(spark: SparkSession, sync: NewestWinsSync, spec: TableSpec, folder: str,
                       checkpoint: str, max_files: int = 16, available_now: bool = True,
                       finished: Finished = lambda: None) -> StreamingQuery:
    """Start the stream of one table's landing folder into the store; snapshots are completed as they finish."""
    sync.ensure([spec])
    stream = (spark.readStream.schema(landed_schema(spec)).option("maxFilesPerTrigger", max_files)
                   .option("recursiveFileLookup", "true").parquet(folder))

    complete = completion(sync, [spec], finished)

    def merge(batch, batch_id):
        sync.apply(spec, batch, batch_name(checkpoint, batch_id))
        complete()

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"sync_{spec.name}_{abs(hash(checkpoint)) % 10**8}").start()


def run_table_streams(spark: SparkSession, sync: NewestWinsSync, folders: dict[str, str],
                      specs: Sequence[TableSpec], checkpoint_root: str, max_files: int = 16,
                      finished: Finished = lambda: None) -> None:
    """Run one stream per table concurrently until every landed file is applied."""
    queries = [start_table_stream(spark, sync, s, folders[s.name], f"{checkpoint_root}/{s.name}", max_files,
                                  finished=finished)
               for s in specs]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed") from None
