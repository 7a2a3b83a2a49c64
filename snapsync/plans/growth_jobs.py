"""Jobs about growing lists: what each snapshot adds to a dimension, and repairing a stopped genre step."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..presets import GENRES, NAME_BASICS, PROFESSIONS, TITLE_BASICS
from ..session import new_run_root
from ..sources.catalog import landed_schema, read_table
from ..sources.store import TableStore
from ..spec import ListSpec, TableSpec
from . import sqltext as S
from .sync import SnapshotSync, snapshot_dates

GROWTH_SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("snapshot_date", T.DateType()),
                              T.StructField("name", T.StringType())])


def _repair_sql(spec: TableSpec, ls: ListSpec) -> str:
    first = S.stored(spec, f"snapshot_date = (SELECT min(snapshot_date) FROM {spec.name})")
    early, late = (S.tokens(t, ls.owner, ls.column, ls.max_tokens) for t in (first, S.stored(spec)))
    return (
        f"WITH a AS (SELECT DISTINCT {ls.owner}, {S.fold('token')} AS k, token FROM ({early}) x), "
        f"z AS (SELECT DISTINCT {ls.owner}, {S.fold('token')} AS k, token FROM ({late}) x), "
        "names AS (SELECT k, min(token) AS name, 0 AS step FROM a GROUP BY k UNION ALL "
        "SELECT k, min(token), 1 FROM z WHERE k NOT IN (SELECT k FROM a) GROUP BY k), "
        "d AS (SELECT k, name, CAST(row_number() OVER (ORDER BY step, name) AS INTEGER) AS id FROM names) "
        f"SELECT {ls.owner}, d.id AS {ls.id_column}, d.name AS {ls.name_column}, min(p.late) = 1 AS repaired FROM ("
        f"SELECT {ls.owner}, k, 0 AS late FROM a UNION ALL SELECT {ls.owner}, k, 1 FROM z) p JOIN d ON d.k = p.k GROUP BY ALL")


def _both_sql(spec: TableSpec, additions: str) -> TableSpec:
    return replace(spec, name=f"(SELECT * FROM {spec.name} UNION ALL BY NAME SELECT * FROM {additions})")


# Test-only statements (case and accents folded, see list_jobs): pairs of the first and of the last stored rows.
FOLDED_GENRE_REPAIR_SQL = _repair_sql(TITLE_BASICS, GENRES)
FOLDED_PROFESSION_REPAIR_SQL = _repair_sql(_both_sql(NAME_BASICS, "name_additions"), PROFESSIONS)


def _growth_sql(kind: str, spec: TableSpec, additions: str, ls: ListSpec) -> str:
    both = _both_sql(spec, additions)
    tokens = S.tokens(S.stored_per_step(both), ls.owner, ls.column, ls.max_tokens, extra="step")
    return (f"SELECT '{kind}' AS dimension, CAST(row_number() OVER (ORDER BY step, name) AS INTEGER) AS id, "
            f"step AS snapshot_date, name FROM (SELECT min(step) AS step, min((step, token))[2] AS name "
            f"FROM ({tokens}) t GROUP BY {S.fold('token')}) x")


# Test-only statement (case and accents folded): each name with the snapshot that first has it.
FOLDED_DIMENSION_GROWTH_SQL = (_growth_sql("genre", TITLE_BASICS, "title_additions", GENRES) + " UNION ALL "
                               + _growth_sql("profession", NAME_BASICS, "name_additions", PROFESSIONS))


class GrowthReport:
    """Writes down the ids that each snapshot adds to a dimension, before bridges use them.

    Ids are dense, so the reported rows tell where the next report begins; a run that stops after the
    dimension has grown reports those ids when it is repeated.
    """

    def __init__(self, store: TableStore, lists: list[ListSpec]):
        self.store = store
        for ls in lists:
            store.reset(self.table(ls), GROWTH_SCHEMA)

    def table(self, ls: ListSpec) -> str:
        return f"{ls.dimension}_growth"

    def __call__(self, ls: ListSpec, dimension: DataFrame, snapshot_date) -> None:
        reported = self.store.growing_row_count(self.table(ls))
        if self.store.growing_row_count(ls.dimension) > reported:
            self.store.append(self.table(ls), dimension.filter(F.col(ls.id_column) > reported).select(
                F.col(ls.id_column).alias("id"), F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                F.col(ls.name_column).alias("name")))

    def read(self, ls: ListSpec) -> DataFrame:
        return self.store.read_growing(self.table(ls), GROWTH_SCHEMA)


def _with_additions(spark: SparkSession, folder: str, spec: TableSpec, additions: str) -> DataFrame:
    later = spark.read.schema(landed_schema(spec)).parquet(f"{folder.rstrip('/')}/{additions}.parquet")
    return read_table(spark, folder, spec.name).unionByName(later)


def dimension_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and profession id, its name and the snapshot whose merge added it."""
    specs = [TITLE_BASICS, NAME_BASICS]
    store = TableStore(spark, new_run_root(spark, "dimension_growth"))
    report = GrowthReport(store, [GENRES, PROFESSIONS])
    sync = SnapshotSync(spark, store, lists=[GENRES, PROFESSIONS], before_pairs=report)
    sync.reset(specs)
    sync.apply_tables({TITLE_BASICS.name: _with_additions(spark, folder, TITLE_BASICS, "title_additions"),
                       NAME_BASICS.name: _with_additions(spark, folder, NAME_BASICS, "name_additions")}, specs)
    genres, professions = (report.read(ls).select(F.lit(kind).alias("dimension"), "id", "snapshot_date", "name")
                           for ls, kind in ((GENRES, "genre"), (PROFESSIONS, "profession")))
    return genres.unionByName(professions)


def repaired_pairs(spark: SparkSession, source: DataFrame, spec: TableSpec, ls: ListSpec, label: str) -> DataFrame:
    """Owner, id, name and ``repaired`` per pair after one repair of a list step that had stopped after the first snapshot."""
    dates = snapshot_dates(source)
    store = TableStore(spark, new_run_root(spark, label))
    sync = SnapshotSync(spark, store, lists=[ls])
    sync.reset([spec])
    sync.apply_all(spec, source, dates[:1])
    SnapshotSync(spark, store, lists=()).apply_all(spec, source, dates[1:])  # the list step is stopped
    before, last = sync.read_bridge(ls), store.current_version(ls.bridge)
    sync.repair_lists(spec)
    added = store.read_growing(ls.bridge, ls.bridge_schema(), after=last)
    pairs = before.withColumn("repaired", F.lit(False)).unionByName(added.withColumn("repaired", F.lit(True)))
    return pairs.join(sync.read_dimension(ls), ls.id_column).select(ls.owner, ls.id_column, ls.name_column, "repaired")


def genre_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Title and genre pairs after the genre step, stopped after the first snapshot, was repaired once."""
    return repaired_pairs(spark, read_table(spark, folder, TITLE_BASICS.name), TITLE_BASICS, GENRES, "genre_repair")


def profession_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Person and profession pairs after the profession step, stopped after the first of all snapshots and later
    additions, was repaired once."""
    source = _with_additions(spark, folder, NAME_BASICS, "name_additions")
    return repaired_pairs(spark, source, NAME_BASICS, PROFESSIONS, "profession_repair")
