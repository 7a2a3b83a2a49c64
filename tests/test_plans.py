"""Physical plans: JVM-only expressions, pruning, narrow reads and size-based broadcasts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from snapsync.operators.merge import change_detection
from snapsync.operators.normalize import dimension_lookup, split_explode
from snapsync.plans import landing_jobs, row_jobs
from snapsync.plans.prepare import prepare_snapshot
from snapsync.plans.sync import SnapshotSync
from snapsync.presets import GENRES, TITLE_BASICS
from snapsync.sources.catalog import read_table
from snapsync.sources.layout import read_title_layout, write_title_layout
from snapsync.sources.store import TableStore

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_evaluation(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (row_jobs.person_row_hashes(spark, folder), row_jobs.genre_tokens(spark, folder),
               landing_jobs.tsv_parse(spark, folder), landing_jobs.landing_load_counts(spark, folder)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def _stored_titles(spark, folder):
    sync = SnapshotSync(spark, TableStore(spark, tempfile.mkdtemp(prefix="plan-")), lists=[GENRES])
    sync.reset([TITLE_BASICS])
    source = read_table(spark, folder, TITLE_BASICS.name)
    sync.apply_all(TITLE_BASICS, source)
    return sync, source


def test_stored_side_reads_key_and_hash_only(spark, data_dir):
    sync, source = _stored_titles(spark, os.path.join(data_dir, "sf0.001"))
    incoming = prepare_snapshot(source.filter(F.col("snapshot_date") == F.lit("2026-11-08")), TITLE_BASICS).rows
    text = plan(change_detection(incoming, sync.read(TITLE_BASICS), TITLE_BASICS.key))
    assert "ReadSchema: struct<tconst:string,row_hash:binary>" in text
    assert "EqualTo(snapshot_date,2026-11-08)" in text


def test_year_lookup_prunes_partitions(spark, data_dir):
    sync, _ = _stored_titles(spark, os.path.join(data_dir, "sf0.001"))
    write_title_layout(sync.store, sync.read(TITLE_BASICS))
    lookup = read_title_layout(sync.store, TITLE_BASICS.stored_schema()).filter(F.col("startYear") == "1994")
    text = plan(lookup)
    assert "PartitionFilters: [isnotnull(startYear" in text and "(startYear#" in text


def test_small_dimension_is_broadcast(spark, data_dir):
    sync, _ = _stored_titles(spark, os.path.join(data_dir, "sf0.001"))
    tokens = split_explode(sync.read(TITLE_BASICS), ["tconst"], "genres", 3)
    joined = dimension_lookup(tokens, sync.read_dimension(GENRES), GENRES)
    joined.collect()
    assert "BroadcastHashJoin" in plan(joined)


def test_bucketed_store_joins_without_shuffling_the_stored_side(spark, data_dir):
    from snapsync.sources.store import BucketedTableStore

    folder = os.path.join(data_dir, "sf0.001")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = BucketedTableStore(spark, tempfile.mkdtemp(prefix="bucketed-"), buckets=partitions)
    sync = SnapshotSync(spark, store, lists=())
    sync.reset([TITLE_BASICS])
    source = read_table(spark, folder, TITLE_BASICS.name)
    dates = [r[0] for r in source.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for d in dates[:2]:
        sync.apply(TITLE_BASICS, source.filter(F.col("snapshot_date") == F.lit(d)), d)
    stored = sync.read(TITLE_BASICS)
    incoming = prepare_snapshot(source.filter(F.col("snapshot_date") == F.lit(dates[2])), TITLE_BASICS).rows
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = change_detection(incoming, stored, TITLE_BASICS.key)
        text = plan(joined)
        assert text.count("Exchange hashpartitioning") == 1, text
        assert "SortMergeJoin" in text
        ours = {(r.tconst, r.change_class) for r in joined.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    plain = SnapshotSync(spark, TableStore(spark, tempfile.mkdtemp(prefix="plain-")), lists=())
    plain.reset([TITLE_BASICS])
    for d in dates[:2]:
        plain.apply(TITLE_BASICS, source.filter(F.col("snapshot_date") == F.lit(d)), d)
    expected = {(r.tconst, r.change_class)
                for r in change_detection(incoming, plain.read(TITLE_BASICS), TITLE_BASICS.key).collect()}
    assert ours == expected


def test_hot_key_collapses_before_the_shuffle(spark):
    from snapsync.operators.merge import last_row_wins

    # Made-up rows: key "hot" holds a third of all rows.
    rows = [("hot" if i % 3 == 0 else f"k{i}", str(i), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v string, line_no long").repartition(8)
    latest = last_row_wins(df, ["k"], ["line_no"], ["k", "v"])
    text = plan(latest)
    # The plan prints top-down, so the map-side partial aggregate appears after the exchange.
    assert text.index("partial_max") > text.index("Exchange hashpartitioning")
    got = {r.k: (r.v, r.line_no) for r in latest.collect()}
    assert got["hot"] == ("2997", 2997) and len(got) == 2001


def test_landed_lines_stay_where_they_were_read(spark, data_dir):
    text = plan(landing_jobs.tsv_parse(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text
    assert text.count("line#") and text.count("landing_lines.parquet") == 1


def test_name_lookup_reads_exact_spellings(spark, data_dir):
    from snapsync.plans import lookup_jobs

    folder = os.path.join(data_dir, "sf0.001")
    text = plan(lookup_jobs.name_lookup(spark, folder))
    assert "PushedFilters: [" in text and ("In(primaryName" in text or "EqualTo(primaryName" in text), text
    rows = {r.layout: r for r in lookup_jobs.lookup_layout(spark, folder).collect()}
    titles, names = rows["title_basics_by_start_year"], rows["name_basics_by_name"]
    assert titles.partitions > 10 and names.partitions == 1 and titles.rows > 0 and names.rows > 0
    years = read_table(spark, folder, TITLE_BASICS.name).select("startYear").distinct().count()
    assert titles.partitions <= years + 1


def test_large_change_set_leaves_a_bucketed_table_in_place(spark):
    from snapsync.operators.merge import apply_delta
    from snapsync.presets import TITLE_RATINGS
    from snapsync.sources.store import BucketedTableStore

    # Made-up ratings; broadcasting is off, as for a change set too large for it.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = BucketedTableStore(spark, tempfile.mkdtemp(prefix="bucketed-"), buckets=partitions, prefix="large_delta_")
    rows = spark.range(100).selectExpr("'tt' || id AS tconst", "'5.0' AS averageRating", "'1' AS numVotes", "X'00' AS row_hash")
    store.write(TITLE_RATINGS.name, rows, key=TITLE_RATINGS.key)
    delta = rows.filter("tconst LIKE '%7'").withColumn("numVotes", F.lit("2"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merged = apply_delta(store.read(TITLE_RATINGS.name), delta, TITLE_RATINGS)
        assert plan(merged).count("Exchange hashpartitioning") == 1  # the change set's
        assert merged.filter("numVotes = '2'").count() == 10 and merged.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
