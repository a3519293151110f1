"""Model choice, reliability of probabilities, doubtful diagnoses, consistency and adjusted group tests. All small tables are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cogniframe.operators import adjusted, selection
from cogniframe.plans import evaluation_logs, evaluation_sql, stats
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (evaluation_logs.probability_reliability, evaluation_sql.PROBABILITY_RELIABILITY_SQL),
    (evaluation_logs.review_diagnoses, evaluation_sql.REVIEW_DIAGNOSES_SQL),
    (stats.domain_consistency, evaluation_sql.DOMAIN_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), duck(mid_dir).execute(sql).df(), places=9)


def test_chosen_model_and_its_rivals(spark):
    tests = {
        ("mean", "knn"): [0.8, 0.6],
        ("mean", "forest"): [0.7, 0.7],  # as good as knn on average, first by name
        ("mean", "svm"): [0.5, 0.6],
        ("median", "knn"): [0.6, 0.6],
        ("median", "svm"): [0.7],
    }
    rows = [(1, d, m, 0, f, "test", "f1_macro", v) for (d, m), vs in tests.items() for f, v in enumerate(vs)]
    rows += [(1, "mean", "knn", 0, 0, "train", "f1_macro", 0.9), (1, "mean", "tree", 0, 0, "train", "f1_macro", 0.9)]
    kind = "experiment_id long, dataset string, model string, repeat int, fold int, split string, metric string, value double"
    got = {(r.dataset, r.model): r for r in selection.select_model(spark.createDataFrame(rows, kind)).collect()}
    assert set(got) == set(tests)
    best = got["mean", "forest"]
    assert best.chosen and (best.n, best.p_value, best.comparable) == (None, None, None)
    assert math.isclose(got["mean", "knn"].gap, 0.2) and best.gap is None
    # With one degree of freedom, Student's t is the Cauchy distribution.
    t = 0.15 / math.sqrt((1 / 2 + 1 / 4) * 0.005)
    assert got["mean", "svm"].p_value == round(1 - 2 / math.pi * math.atan(t), 6) and got["mean", "svm"].comparable
    assert got["mean", "knn"].p_value == 1.0 and got["mean", "knn"].comparable
    assert (got["median", "knn"].p_value, got["median", "knn"].comparable) == (0.0, False)
    assert (got["median", "svm"].n, got["median", "svm"].p_value, got["median", "svm"].comparable) == (1, None, None)


def _residual(columns, y):
    x = np.column_stack([np.ones(len(y)), *columns])
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    return ((y - x @ fit) ** 2).sum(), np.linalg.matrix_rank(x)


def test_adjusted_differences_equal_least_squares(spark):
    rng = np.random.default_rng(7)
    n = 60
    dc, age, edu = rng.integers(0, 3, n), rng.integers(50, 90, n), rng.integers(0, 2, n)
    y = 0.1 * age + 0.4 * dc + rng.normal(size=n)
    rows = [(int(g), int(a), int(e), float(v), float(g), 2.0, float(a) if g == 1 else None) for g, a, e, v in zip(dc, age, edu, y)]
    rows.append((2, 70, 0, None, None, None, None))
    kind = "dc int, age_num int, nivel_estudio int, noisy double, exact double, constant double, one_group double"
    table, variables = spark.createDataFrame(rows, kind), ["noisy", "exact", "constant", "one_group"]
    test = lambda t: {r.domain: r for r in adjusted.adjusted_differences(t, variables, ["age_num", "nivel_estudio"]).collect()}
    got = test(table)
    rss0, r0 = _residual([age, edu], y)
    rss1, r1 = _residual([age, edu, dc == 1, dc == 2], y)
    assert got["noisy"].n == n and math.isclose(got["noisy"].f, (rss0 - rss1) / (r1 - r0) / (rss1 / (n - r1)), rel_tol=1e-8)
    assert math.isclose(got["noisy"].effect_size, 1 - rss1 / rss0, rel_tol=1e-8)
    # With two numerator degrees of freedom the tail has a closed form.
    assert abs(got["noisy"].p_value - (1 + 2 * got["noisy"].f / (n - r1)) ** (-(n - r1) / 2)) < 1e-6
    for name in variables[1:]:
        assert (got[name].f, got[name].p_value, got[name].effect_size) == (None, None, None)
    moved = test(table.withColumn("age_num", table.age_num + 1_000_000))
    assert math.isclose(moved["noisy"].f, got["noisy"].f, rel_tol=1e-6)
