"""Streaming sync from a landing folder of raw snapshot files (plain or gzipped TSV).

Files are picked up whole, each once, a bounded number per micro-batch.
Every batch is numbered, routed, parsed and checked with the same rules as
the batch job; refused lines go to the quarantine folder, and accepted rows
are merged newest-wins with the stamp (snapshot_date, file_path, line_no), so
a late file of an older snapshot never replaces rows of a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..presets import DEFAULT_LISTS, SNAPSHOT_TABLES
from ..session import written
from ..sources import landing as L
from ..sources.store import TableStore
from .newest_wins import NewestWinsSync
from .snapshot_stream import Finished, batch_name, completion

STAMP = ("snapshot_date", L.FILE, L.LINE_NO)
STAMP_TYPES = (T.DateType(), T.StringType(), T.LongType())
QUARANTINE = "quarantine"


def landing_sync(spark: SparkSession, store: TableStore, lists=DEFAULT_LISTS) -> NewestWinsSync:
    sync = NewestWinsSync(spark, store, STAMP, STAMP_TYPES, lists)
    sync.ensure(SNAPSHOT_TABLES)
    return sync


def apply_landed_batch(sync: NewestWinsSync, raw_batch: DataFrame, batch: str) -> None:
    """Apply one micro-batch of raw text rows (with file metadata) to the stored tables."""
    classified = written(L.classify_lines(L.number_lines(raw_batch), SNAPSHOT_TABLES, dated=True), "classified-lines")
    sync.store.write_batch(QUARANTINE, batch, classified.filter(F.col("reason").isNotNull())
                           .select(L.FILE, L.LINE_NO, "reason", L.LINE))
    parsed = classified.filter(F.col("status") == "accepted")
    present = {r[0] for r in parsed.select("table_name").distinct().collect()}
    for spec in SNAPSHOT_TABLES:
        if spec.name in present:
            sync.apply(spec, L.fields_as_columns(parsed, spec, keep=list(STAMP)), batch)


def quarantined_lines(sync: NewestWinsSync) -> DataFrame:
    """Lines and files refused so far, each with its reason."""
    return sync.store.read_batches(QUARANTINE, T.StructType([
        T.StructField(L.FILE, T.StringType()), T.StructField(L.LINE_NO, T.LongType()),
        T.StructField("reason", T.StringType()), T.StructField(L.LINE, T.StringType())]))


def start_landing_stream(spark: SparkSession, sync: NewestWinsSync, folder: str, checkpoint: str,
                         max_files: int = 8, available_now: bool = True,
                         finished: Finished = lambda: None) -> StreamingQuery:
    """Watch ``folder`` (recursively) and apply each arriving file; snapshots are completed as they finish."""
    raw = (spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
                .option("maxFilesPerTrigger", max_files).load(folder))
    meta = L.with_file_metadata(raw)

    complete = completion(sync, SNAPSHOT_TABLES, finished)

    def merge(batch, batch_id):
        apply_landed_batch(sync, batch, batch_name(checkpoint, batch_id))
        complete()

    writer = meta.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
