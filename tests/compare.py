"""Comparing a Spark result with a check SQL statement run in DuckDB."""

from __future__ import annotations

import datetime
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("title_basics", "name_basics", "title_crew", "title_episode", "title_principals", "title_ratings",
          "landing_lines", "title_additions", "name_additions")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same(df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    missing, extra = d_rows - s_rows, s_rows - d_rows
    assert not missing and not extra, (f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
                                       f"{sum(extra.values())} only in Spark, e.g. {list(extra)[:3]}")
