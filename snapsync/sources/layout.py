"""Lookup layouts: copies of stored tables laid out so selective lookups read few files.

``title_basics`` is written partitioned by ``startYear`` (a year lookup reads
one folder) and sorted by ``genres`` inside each file, so row-group
statistics skip unrelated lists.  ``name_basics`` is range-partitioned and
sorted by ``primaryName``, so an exact name or prefix lookup touches the few
files and row groups whose min/max bracket it.  The range shuffle gives each
task a contiguous key range, so a folder gets few files.

That order is binary, while names are looked up regardless of case and
accents.  So a narrow table of the distinct names goes with the layout: a
lookup finds there how the name is spelled, and reads the persons with these
exact spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import CI_AI, collated
from .store import TableStore

TITLES_BY_YEAR = "title_basics_by_start_year"
NAMES_BY_NAME = "name_basics_by_name"
SPELLINGS = "name_spellings"


def write_title_layout(store: TableStore, titles: DataFrame) -> int:
    laid = titles.repartitionByRange(F.col("startYear"), F.col("genres"), F.col("tconst"))
    return store.write(TITLES_BY_YEAR, laid, partition_by=["startYear"], sort_within=["startYear", "genres", "tconst"])


def write_name_layout(store: TableStore, names: DataFrame) -> int:
    laid = names.repartitionByRange(F.col("primaryName"), F.col("nconst"))
    version = store.write(NAMES_BY_NAME, laid, sort_within=["primaryName", "nconst"])
    store.write(SPELLINGS, store.read(NAMES_BY_NAME).select("primaryName").filter("primaryName IS NOT NULL").distinct())
    return version


def write_lookup_layouts(store: TableStore, titles: DataFrame, names: DataFrame) -> None:
    write_title_layout(store, titles)
    write_name_layout(store, names)


def read_title_layout(store: TableStore, schema=None) -> DataFrame:
    return store.read(TITLES_BY_YEAR, schema)


def read_name_layout(store: TableStore, schema=None) -> DataFrame:
    return store.read(NAMES_BY_NAME, schema)


def persons_named(store: TableStore, name: str, schema=None) -> DataFrame:
    """Persons whose whole name equals ``name`` regardless of case and accents; spaces count."""
    same = collated("primaryName", CI_AI) == collated(F.lit(name), CI_AI)
    spellings = [r.primaryName for r in store.read(SPELLINGS).filter(same).collect()]
    return read_name_layout(store, schema).filter(F.col("primaryName").isin(spellings))
