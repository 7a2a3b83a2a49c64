"""Dimension and bridge jobs against step-wise check SQL.

Statements named FOLDED_* compare names with lower(strip_accents()), which agrees with the
case- and accent-insensitive collation on the catalogue's text (accented Latin letters;
other scripts stay apart).
"""

from __future__ import annotations

import os

import pytest

from snapsync.plans import catalog_jobs as C
from snapsync.plans import growth_jobs as G
from snapsync.plans import list_jobs as LJ
from snapsync.plans import lookup_jobs as LK

from compare import assert_same

CASES = [
    (LJ.title_director_bridge, LJ.TITLE_DIRECTOR_BRIDGE_SQL),
    (LJ.title_writer_bridge, LJ.TITLE_WRITER_BRIDGE_SQL),
    (LJ.known_for_bridge, LJ.KNOWN_FOR_BRIDGE_SQL),
    (LJ.genre_dimension, LJ.FOLDED_GENRE_DIMENSION_SQL),
    (LJ.genre_dimension_all_tokens, LJ.FOLDED_GENRE_DIMENSION_ALL_TOKENS_SQL),
    (LJ.genre_bridge, LJ.FOLDED_GENRE_BRIDGE_SQL),
    (LJ.profession_dimension, LJ.FOLDED_PROFESSION_DIMENSION_SQL),
    (LJ.person_profession_bridge, LJ.FOLDED_PERSON_PROFESSION_BRIDGE_SQL),
    (LJ.distinct_genres, LJ.FOLDED_DISTINCT_GENRES_SQL),
    (LJ.genre_spelling_variants, LJ.FOLDED_GENRE_SPELLING_VARIANTS_SQL),
    (LJ.genre_id_lookup, LJ.FOLDED_GENRE_ID_LOOKUP_SQL),
    (LJ.stale_genre_pairs, LJ.FOLDED_STALE_GENRE_PAIRS_SQL),
    (LJ.titles_by_genre, LJ.FOLDED_TITLES_BY_GENRE_SQL),
    (LK.name_lookup, LK.FOLDED_NAME_LOOKUP_SQL),
    (C.title_catalog, C.FOLDED_TITLE_CATALOG_SQL),
    (C.weekly_risers, C.FOLDED_WEEKLY_RISERS_SQL),
    (G.genre_repair, G.FOLDED_GENRE_REPAIR_SQL),
    (G.profession_repair, G.FOLDED_PROFESSION_REPAIR_SQL),
    (G.dimension_growth, G.FOLDED_DIMENSION_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_list_job_matches_check_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    assert_same(job(spark, folder), folder, sql)
