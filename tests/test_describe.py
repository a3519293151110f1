"""Descriptive tables with results worked out by hand. All values are made up for these tests."""

from __future__ import annotations

from math import exp, pi, sqrt

import pytest

from cogniframe.operators import describe, evaluation, extract, impute, prepare, sheets


@pytest.fixture(scope="module")
def people(spark):
    rows = [(0, 0, 60, 1.0, 2.0), (0, 0, 70, 2.0, 4.0), (0, 1, 80, 3.0, 6.0), (0, 1, 90, 10.0, None), (1, 0, 65, 5.0, 7.0), (1, 0, 65, None, 7.0)]
    return spark.createDataFrame(rows, "dc int, nivel_estudio int, age_num int, a double, b double").cache()


def keyed(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_columns_described(people):
    got = keyed(describe.describe(people, ["a", "b"]), "column")
    a = got[("a",)]
    assert (a["count"], a["mean"], a["min"], a.q1, a.median, a.q3, a["max"]) == (5, 4.2, 1.0, 2.0, 3.0, 5.0, 10.0)
    assert a["std"] == pytest.approx(sqrt((3.2**2 + 2.2**2 + 1.2**2 + 5.8**2 + 0.8**2) / 4))
    groups = keyed(describe.describe(people, ["a"], ["dc"]), "dc", "column")
    assert (groups[(0, "a")].median, groups[(0, "a")].q3, groups[(1, "a")]["count"], groups[(1, "a")]["std"]) == (2.5, 4.75, 1, None)


def test_classes_and_ages(people):
    shares = keyed(describe.class_distribution(people), "attribute", "value")
    assert shares[("dc", 0)].n == 4 and shares[("dc", 0)].pct == pytest.approx(400 / 6)
    assert (shares[("dc", 2)].n, shares[("dc", 2)].pct) == (0, 0.0)
    ages = keyed(describe.age_group_stats(people), "dc")
    assert tuple(ages[(0,)])[2:] == (4, 75.0, 12.91, 60, 90)
    assert ages[(0,)].group_name == describe.CLASS_NAMES[0]


def test_group_tables(people):
    names = describe.CLASS_SLUGS
    wide = keyed(describe.group_summary_wide(people, ["a"]), "domain")[("a",)]
    assert [wide[f"{k}_{names[0]}"] for k in ("n", "mean", "median", "std")] == [4, 4.0, 2.5, 4.08]
    assert [wide[f"{k}_{names[2]}"] for k in ("n", "mean", "median", "std")] == [0, None, None, None]
    profiles = keyed(describe.group_profile(people, ["a", "b"]), "dc", "domain")
    assert {k: (r.n, r.mean_score) for k, r in profiles.items()} == {(0, "a"): (4, 4.0), (0, "b"): (3, 4.0), (1, "a"): (1, 5.0), (1, "b"): (2, 7.0)}
    cross = keyed(describe.crosstab(people), "nivel_estudio")
    assert {k[0]: (r[f"n_{names[0]}"], r[f"n_{names[1]}"], r[f"n_{names[2]}"], r.total) for k, r in cross.items()} == {0: (2, 2, 0, 4), 1: (2, 0, 0, 2)}


def test_histogram(people):
    got = keyed(describe.histogram(people, ["a"], bins_all=3, bins_group=2), "scope", "bin")
    assert [(got[("all", i)].lower, got[("all", i)].upper, got[("all", i)]["count"]) for i in range(3)] == [(1.0, 4.0, 3), (4.0, 7.0, 1), (7.0, 10.0, 1)]
    assert [got[("dc=0", i)]["count"] for i in (0, 1)] == [3, 1]
    assert [(got[("dc=1", i)].lower, got[("dc=1", i)]["count"]) for i in (0, 1)] == [(5.0, 1), (5.0, 0)]  # one value: no width


def test_density(spark):
    table = spark.createDataFrame([(0, 0.0), (0, 2.0), (1, 2.0)], "dc int, a double")
    got = keyed(describe.kernel_density(table, ["a"], points=3), "scope", "point")
    assert {s for s, _ in got} == {"all", "dc=0"}  # one value has no spread
    h = sqrt(2) * 2**-0.2
    assert [got[("dc=0", i)].x for i in range(3)] == pytest.approx([-3 * h, 1.0, 2 + 3 * h])
    assert got[("dc=0", 1)].density == pytest.approx(exp(-1 / (2 * h * h)) / (h * sqrt(2 * pi)))


def test_box(spark):
    table = spark.createDataFrame([(0, v) for v in (1.0, 2.0, 3.0, 4.0, 100.0, None)], "dc int, a double")
    (r,) = describe.box_stats(table, ["a"]).collect()
    assert (r.n, r.q1, r.median, r.q3, r["mean"], r.whisker_low, r.whisker_high, r.n_outliers) == (5, 2.0, 3.0, 4.0, 22.0, 1.0, 4.0, 1)


def test_lines_of_pairs(people, spark):
    got = keyed(describe.pairwise_regression(people, ["a", "b"]), "dc", "x_domain", "y_domain")
    line = got[(0, "a", "b")]
    assert (line.n, line.slope, line.intercept, line.r2) == (3, pytest.approx(2.0), pytest.approx(0.0), pytest.approx(1.0))
    assert (got[(1, "a", "b")].n, got[(1, "a", "b")].slope) == (1, None)
    flat = spark.createDataFrame([(0, 1.0, 5.0), (0, 2.0, 5.0)], "dc int, a double, b double")
    got = keyed(describe.pairwise_regression(flat, ["a", "b"]), "x_domain", "y_domain")
    assert (got[("a", "b")].slope, got[("a", "b")].intercept, got[("a", "b")].r2) == (0.0, 5.0, 1.0)  # a level line fits a constant exactly
    assert got[("b", "a")].slope is None and got[("b", "a")].r2 is None


RATING = "workbook string, sheet_name string, layout int, dc int, test_name string, rating string"


def test_medians_fill_gaps(spark):
    table = spark.createDataFrame([(0, 1.0, None), (0, 3.0, None), (0, None, 5.0), (1, 9.0, 6.0), (1, 11.0, None)], "dc int, a double, b double")
    by_group = impute.fill_group_median(table, ["a", "b"], high_missing=0.3).toPandas()
    assert sorted(by_group.a) == [1.0, 2.0, 3.0, 9.0, 11.0] and by_group.b.isna().sum() == 3
    overall = impute.fill_median(table, ["a", "b"]).toPandas()
    assert sorted(overall.a) == [1.0, 3.0, 6.0, 9.0, 11.0] and sorted(overall.b) == [5.0, 5.5, 5.5, 5.5, 6.0]


def test_confusion_lists_every_pair(spark):
    preds = spark.createDataFrame([(1, "knn", 0, 0, 0), (1, "knn", 0, 0, 1), (1, "knn", 0, 0, 1)], "experiment_id long, model string, repeat int, label int, prediction int")
    got = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(preds).collect()}
    assert len(got) == 9 and got.pop((0, 0)) == 1 and got.pop((0, 1)) == 2 and set(got.values()) == {0}


def test_paired_comparison(spark):
    kind = "experiment_id long, dataset string, model string, repeat int, fold int, split string, metric string, value double, logged_at timestamp"
    rows = [(1, d, "knn", r, 0, "test", "f1_macro", 0.5 + (d == "median") * (r + 1) / 100, None) for r in range(20) for d in ("mean", "median")]
    rows += [(1, "mean", "knn", 99, 0, "test", "f1_macro", 0.0, None)]  # no partner
    (got,) = evaluation.compare_datasets(spark.createDataFrame(rows, kind)).collect()
    assert (got.n_pairs, got.w, got.verdict) == (20, 0.0, "median")
    assert (got.mean_diff, got.median_diff) == (pytest.approx(0.105), pytest.approx(0.105))


def test_model_input(spark):
    rows = [("w", "s1", 0, 1.0), ("w", "s2", 1, 3.0), ("w", "s3", 2, None), ("w", "s4", -1, 50.0), ("w", "s5", None, 50.0)]
    got = prepare.design_matrix(spark.createDataFrame(rows, "workbook string, sheet_name string, dc int, a double"), cols=["a"])
    assert got.columns == ["workbook", "sheet_name", "label", "a"]
    assert {(r.label, round(r.a, 6)) for r in got.collect()} == {(0.0, -1.224745), (1.0, 1.224745), (2.0, 0.0)}


def test_catalog_and_records(spark):
    listed = spark.createDataFrame([("w", "full", 0, None, 2), ("w", "empty", 1, None, 1)], "workbook string, sheet_name string, sheet_idx int, file_modified timestamp, n_versions int")
    cells = [(3, 0, "Nombre"), (3, 1, "uno"), (5, 0, "NOMBRE "), (5, 1, "dos"), (6, 0, "Edad")]
    current = spark.createDataFrame([("w", "full", *c) for c in cells], "workbook string, sheet_name string, row_idx int, col_idx int, value string")
    assert {(r.sheet_name, r.n_rows, r.n_cells) for r in sheets.sheet_catalog(listed, current).collect()} == {("full", 3, 5), ("empty", 0, 0)}
    accepted = spark.createDataFrame([("w", "full", 0, 1, 70)], "workbook string, sheet_name string, layout int, dc int, age int")
    layouts = spark.createDataFrame([(0, 0, 3, 0, "espacio")], "layout int, label_col int, value_col int, education_level int, keyword string")
    assert {(r.field, r.value) for r in extract.key_value_record(current, accepted, layouts).collect()} == {("nombre", "dos"), ("edad", None)}
