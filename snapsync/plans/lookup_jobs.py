"""Lookups served by the stored lookup layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..presets import NAME_BASICS, TITLE_BASICS
from ..sources.layout import (NAMES_BY_NAME, TITLES_BY_YEAR, persons_named, read_name_layout, read_title_layout,
                              write_lookup_layouts)
from ..spec import TableSpec
from ..session import new_run_root
from ..sources.catalog import read_table
from ..sources.store import TableStore
from .sync import SnapshotSync
from . import sqltext as S

# Test-only statement: persons named 'Mara Velen' with case and accents folded (see list_jobs).
FOLDED_NAME_LOOKUP_SQL = (
    "SELECT nconst, primaryName FROM (" + S.stored(NAME_BASICS) + ") n "
    "WHERE " + S.fold("primaryName") + " = 'mara velen'")

# Check SQL: stored titles that started in 1994.
TITLES_BY_START_YEAR_SQL = (
    "SELECT tconst, titleType, primaryTitle, startYear FROM (" + S.stored(TITLE_BASICS) + ") t "
    "WHERE startYear = '1994'")


def _layouts(spark: SparkSession, folder: str, label: str):
    specs = [TITLE_BASICS, NAME_BASICS]
    sync = SnapshotSync(spark, TableStore(spark, new_run_root(spark, label)), lists=())
    sync.reset(specs)
    sync.apply_tables({s.name: read_table(spark, folder, s.name) for s in specs}, specs)
    write_lookup_layouts(sync.store, sync.read(TITLE_BASICS), sync.read(NAME_BASICS))
    return sync.store


def _schema(spec: TableSpec):
    return spec.stored_schema()


def lookup_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Writes both layouts and reports, per layout, its rows, files and partition folders."""
    store = _layouts(spark, folder, "lookup_layout")
    frames = []
    for name, df in ((TITLES_BY_YEAR, read_title_layout(store, _schema(TITLE_BASICS))),
                     (NAMES_BY_NAME, read_name_layout(store, _schema(NAME_BASICS)))):
        path = F.col("_metadata.file_path")
        frames.append(df.select(path.alias("_file"), F.regexp_extract(path, r"/(startYear=[^/]*)/", 1).alias("_part"))
                        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_file").alias("files"),
                             F.count_distinct("_part").alias("partitions"))
                        .select(F.lit(name).alias("layout"), "rows", "files", "partitions"))
    return frames[0].unionByName(frames[1])


def titles_by_start_year(spark: SparkSession, folder: str, year: str = "1994") -> DataFrame:
    """Stored titles whose startYear equals ``year``; only that year's folder is read."""
    store = _layouts(spark, folder, "titles_by_start_year")
    titles = read_title_layout(store, _schema(TITLE_BASICS))
    return titles.filter(F.col("startYear") == F.lit(year)).select("tconst", "titleType", "primaryTitle", "startYear")


def name_lookup(spark: SparkSession, folder: str, name: str = "Mara Velen") -> DataFrame:
    """Stored persons whose whole name equals ``name`` ignoring case and accents (spaces count)."""
    store = _layouts(spark, folder, "name_lookup")
    return persons_named(store, name, _schema(NAME_BASICS)).select("nconst", "primaryName")
