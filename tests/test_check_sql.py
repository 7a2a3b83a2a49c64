"""Each job against its check SQL statement, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from snapsync.plans import catalog_jobs as C
from snapsync.plans import history_jobs as H
from snapsync.plans import landing_jobs as J
from snapsync.plans import quality_jobs as Q
from snapsync.plans import list_jobs as LJ
from snapsync.plans import lookup_jobs as LK
from snapsync.plans import row_jobs as R
from snapsync.plans import sync_jobs as SJ

from compare import assert_same

CASES = [
    (R.episode_canonical_rows, R.EPISODE_CANONICAL_ROWS_SQL),
    (R.episode_null_sentinel, R.EPISODE_NULL_SENTINEL_SQL),
    (R.person_collapse_missing, R.PERSON_COLLAPSE_MISSING_SQL),
    (R.person_collapse_missing_empty, R.PERSON_COLLAPSE_MISSING_EMPTY_SQL),
    (R.principals_last_row_wins, R.PRINCIPALS_LAST_ROW_WINS_SQL),
    (R.profession_nth_token, R.PROFESSION_NTH_TOKEN_SQL),
    (R.genre_tokens, R.GENRE_TOKENS_SQL),
    (R.all_genre_tokens, R.ALL_GENRE_TOKENS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)


MORE_CASES = [
    (Q.repeated_keys, Q.REPEATED_KEYS_SQL),
    (Q.exact_duplicate_rows, Q.EXACT_DUPLICATE_ROWS_SQL),
    (Q.snapshot_constraint_violations, Q.CONSTRAINT_VIOLATIONS_SQL),
    (Q.late_file_report, Q.LATE_FILE_REPORT_SQL),
    (H.title_snapshot_diff, H.TITLE_SNAPSHOT_DIFF_SQL),
    (H.title_changed_columns, H.TITLE_CHANGED_COLUMNS_SQL),
    (H.stale_rows, H.STALE_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_report_matches_check_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)


LANDING_CASES = [
    (J.dataset_routing, J.DATASET_ROUTING_SQL),
    (J.header_alignment, J.HEADER_ALIGNMENT_SQL),
    (J.tsv_parse, J.TSV_PARSE_SQL),
    (J.bad_line_rejects, J.BAD_LINE_REJECTS_SQL),
    (J.landing_load_counts, J.LANDING_LOAD_COUNTS_SQL),
    (J.principals_row_slice, J.PRINCIPALS_ROW_SLICE_SQL),
    (J.landing_constraint_violations, J.LANDING_CONSTRAINT_VIOLATIONS_SQL),
    (J.landing_line_audit, J.LANDING_LINE_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", LANDING_CASES, ids=[c[0].__name__ for c in LANDING_CASES])
def test_landing_job_matches_check_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)


SYNC_CASES = [
    (SJ.title_change_detection, SJ.TITLE_CHANGE_DETECTION_SQL),
    (SJ.sync_change_report, SJ.SYNC_CHANGE_REPORT_SQL),
    (SJ.rejects_summary, SJ.REJECTS_SUMMARY_SQL),
    (LJ.genre_title_counts, LJ.GENRE_TITLE_COUNTS_SQL),
    (LK.titles_by_start_year, LK.TITLES_BY_START_YEAR_SQL),
    (C.season_guide, C.SEASON_GUIDE_SQL),
    (C.dangling_references, C.DANGLING_REFERENCES_SQL),
    (C.collaboration_distance, C.COLLABORATION_DISTANCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SYNC_CASES, ids=[c[0].__name__ for c in SYNC_CASES])
def test_sync_job_matches_check_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)
