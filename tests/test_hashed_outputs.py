"""Jobs whose output carries the XXH64 row hash, against check SQL plus the xxhash package.

The check statements return the canonical text where the job returns the
hash; the test hashes that text with the independent ``xxhash`` package.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
import xxhash
from snapsync.plans import landing_jobs as LJ
from snapsync.plans import row_jobs as RJ
from snapsync.plans import sync_jobs as SJ
from snapsync.presets import SNAPSHOT_TABLES

from compare import duckdb_rows, spark_rows


def xxh(text: str) -> str:
    return xxhash.xxh64(text.encode("utf-8"), seed=0).hexdigest()


def assert_same_hashed(df, folder, sql, hash_col="row_hash"):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    i = [c.lower() for c in d_cols].index(hash_col.lower())
    hashed = Counter()
    for row, n in d_rows.items():
        hashed[row[:i] + (xxh(row[i]),) + row[i + 1:]] += n
    missing, extra = hashed - s_rows, s_rows - hashed
    assert not missing and not extra, (f"{sum(missing.values())} only in SQL e.g. {list(missing)[:2]}; "
                                       f"{sum(extra.values())} only in Spark e.g. {list(extra)[:2]}")


@pytest.mark.parametrize("table", [s.name for s in SNAPSHOT_TABLES])
def test_table_sync(spark, data_dir, table):
    folder = os.path.join(data_dir, "odd")
    job = getattr(SJ, f"sync_{table}")
    assert_same_hashed(job(spark, folder), folder, SJ.SYNCED_TABLE_CANONICAL_SQL[table])



@pytest.mark.parametrize("job,sql", [
    (LJ.landing_full_build, LJ.LANDED_FIRST_LOAD_CANONICAL_SQL),
    (LJ.landing_incremental_sync, LJ.LANDED_ALL_SNAPSHOTS_CANONICAL_SQL),
    (RJ.person_row_hashes, RJ.PERSON_CANONICAL_ROWS_SQL),
], ids=["landing_full_build", "landing_incremental_sync", "row_hashes"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hashed_landing_and_rows(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same_hashed(job(spark, folder), folder, sql)
