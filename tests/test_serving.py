"""Similar titles against all pairs; changed records against whole catalogues of every week."""

from __future__ import annotations

import os
import random
from pathlib import Path

import duckdb
import pytest

from snapsync.operators import overlap
from snapsync.operators.overlap import most_similar
from snapsync.plans import catalog_jobs as C
from snapsync.plans import serving_jobs as J

from compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_titles_match_all_pairs(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert_same(J.similar_titles(spark, folder), folder, J.SIMILAR_TITLES_SQL)


def brute_force(sets: dict[str, set], top: int) -> set:
    out = set()
    for a, x in sets.items():
        near = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in sets.items() if a != b and x & y)
        out |= {(a, rank + 1, b, shared, -distance) for rank, (distance, b, shared) in enumerate(near[:top])}
    return out


@pytest.mark.parametrize("group_size", [1, 8, 1000])
def test_group_size_does_not_change_the_result(spark, group_size):
    """Made-up sets with members in nearly every set, equal sets and repeated pairs; small groups are refined often."""
    rng = random.Random(7)
    members = {f"o{i:03}": {f"m{int(rng.paretovariate(0.7)) % 40:02}" for _ in range(rng.randint(1, 6))} for i in range(220)}
    members["lone"] = {"nobody else"}
    rows = [(o, m) for o, ms in members.items() for m in ms] * 2 + [("o001", None), (None, "m01")]
    df = spark.createDataFrame(rows, "o string, m string")
    got = most_similar(df, "o", "m", top=3, group_size=group_size).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(members, 3)


def test_small_groups_are_compared_where_they_are_gathered(spark, monkeypatch):
    """Only the finished lists are joined with the sets; no group's classes travel a second time to meet its partners."""
    joined = []
    join = overlap.join_with_heavy_keys
    monkeypatch.setattr(overlap, "join_with_heavy_keys", lambda rows, lists, key: joined.append(key) or join(rows, lists, key))
    sets = {"a": {"x", "y"}, "b": {"x"}, "c": {"y", "z"}}
    df = spark.createDataFrame([(o, m) for o, ms in sets.items() for m in ms], "o string, m string")
    assert {tuple(r) for r in most_similar(df, "o", "m").collect()} == brute_force(sets, 10)
    assert joined == ["members"]


def test_no_sets_give_no_rows(spark):
    assert most_similar(spark.createDataFrame([], "o string, m string"), "o", "m").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_updates_are_the_differences_of_whole_catalogues(spark, data_dir, tmp_path, scale):
    folder = Path(data_dir) / scale
    got = {(str(r.snapshot_date), r.tconst): r for r in J.catalog_updates(spark, str(folder)).collect()}
    expected, before = {}, {}
    for date in ("2026-11-01", "2026-11-08", "2026-11-15"):
        part = tmp_path / date
        part.mkdir()
        for spec in J.RECORD_TABLES:
            duckdb.sql(f"COPY (SELECT * FROM read_parquet('{folder / spec.name}.parquet') WHERE snapshot_date <= '{date}') "
                       f"TO '{part / spec.name}.parquet' (FORMAT parquet)")
        now = {r.tconst: r.asDict() for r in C.title_catalog(spark, str(part)).collect()}
        for tconst, record in now.items():
            old = before.get(tconst)
            changed = [c for c in record if record[c] != old[c]] if old else None
            if changed != []:
                expected[date, tconst] = {**record, "changed_columns": changed}
        before = now
    assert got.keys() == expected.keys()
    for key, record in expected.items():
        row = got[key].asDict()
        row.pop("snapshot_date")
        assert row == record
    assert any(r["changed_columns"] for r in expected.values())


def test_updates_follow_people_series_and_credits_without_reading_stored_tables_again(spark, tmp_path, monkeypatch):
    """Made-up titles: each change of a linked row updates the titles that show it, from the change sets alone."""
    weeks = {
        "title_basics": [("tt1", "One", "Drama,Comedy", 1), ("tt2", "Show", None, 1), ("tt1", "One", "comedy", 2),
                         ("tt2", "Renamed", None, 3), ("tt3", "Late", "Drama", 3)],
        "name_basics": [("nm1", "Ann", 1), ("nm1", "Anna", 2), ("nm2", "Bo", 3)],
        "title_episode": [("tt1", "tt2", 1)],
        "title_principals": [("tt1", "2", "nm1", 1), ("tt1", "10", "nm2", 1), ("tt1", "2", None, 3), ("tt3", "1", "nm1", 1)],
        "title_ratings": [("tt2", "5.0", 1), ("tt2", "5.0", 2), ("tt3", "6.0", 2)]}
    columns = {"title_basics": ["tconst", "primaryTitle", "genres"], "name_basics": ["nconst", "primaryName"],
               "title_episode": ["tconst", "parentTconst"], "title_principals": ["tconst", "ordering", "nconst"],
               "title_ratings": ["tconst", "averageRating"]}
    for spec in J.RECORD_TABLES:
        rows = [(*row, i) for i, row in enumerate(weeks[spec.name])]
        df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns[spec.name]) + ", week int, line_no long")
        df = df.selectExpr("*", "date_add(DATE'2026-10-25', 7 * week) AS snapshot_date", "TIMESTAMP_NTZ'2026-11-20 00:00:00' AS landed_at")
        df.drop("week").write.parquet(str(tmp_path / f"{spec.name}.parquet"))

    reads, synced = [], J.synced_tables

    def watched(*args):
        sync, counts = synced(*args)
        read = sync.store.read
        monkeypatch.setattr(sync.store, "read", lambda table, *more: reads.append(table) or read(table, *more))
        return sync, counts

    monkeypatch.setattr(J, "synced_tables", watched)
    got = {(r.snapshot_date.day, r.tconst): r for r in J.catalog_updates(spark, str(tmp_path)).collect()}
    assert {k: r.changed_columns for k, r in got.items()} == {
        (1, "tt1"): None, (1, "tt2"): None, (8, "tt1"): ["genres", "credits"], (15, "tt1"): ["seriesTitle", "credits"],
        (15, "tt2"): ["primaryTitle"], (15, "tt3"): None}
    people = {k: [(c.ordering, c.nconst, c.primaryName) for c in r.credits] for k, r in got.items()}
    assert people[1, "tt1"] == [("2", "nm1", "Ann"), ("10", "nm2", None)]
    assert people[8, "tt1"] == [("2", "nm1", "Anna"), ("10", "nm2", None)]
    assert people[15, "tt1"] == [("2", None, None), ("10", "nm2", "Bo")]
    assert people[15, "tt3"] == [("1", "nm1", "Anna")] and got[15, "tt3"].averageRating == "6.0"
    assert got[8, "tt1"].genres == ["Comedy"] and got[1, "tt1"].seriesTitle == "Show" and got[15, "tt1"].seriesTitle == "Renamed"
    assert not reads
