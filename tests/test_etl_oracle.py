"""The report job's queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from cogniframe.plans import etl, etl_sql
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("current_sheet_versions", etl_sql.CURRENT_CELLS_SQL),
    ("detect_layout", etl_sql.DETECT_LAYOUT_SQL),
    ("sheet_rejects", etl_sql.SHEET_REJECTS_SQL),
    ("extract_observations", etl_sql.EXTRACT_OBSERVATIONS_SQL),
    ("normalize_ratings", etl_sql.NORMALIZE_RATINGS_SQL),
    ("impute_by_group", etl_sql.IMPUTE_BY_GROUP_SQL),
    ("domain_scores", etl_sql.DOMAIN_SCORES_SQL),
    ("score_tables", etl_sql.SCORE_TABLES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, name, sql):
    expected = duck(mid_dir).execute(sql).df()
    assert_same(getattr(etl, name)(spark, mid_dir), expected)
