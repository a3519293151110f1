"""Small report tables with results worked out by hand. All values are made up for these tests."""

from __future__ import annotations

from cogniframe.operators import evaluation, impute, sheets


def test_group_median_falls_back_to_the_column_median(spark):
    rows = [(0, 1.0, 1.0), (0, 3.0, None), (0, None, None), (1, 10.0, 2.0), (1, 20.0, None), (1, 30.0, 3.0), (2, None, 4.0)]
    table = spark.createDataFrame(rows, "dc int, a double, b double")
    got = impute.fill_group_or_overall_median(table, ["a", "b"]).toPandas()
    assert list(got.columns) == ["dc", "a", "b", "a_missing", "b_missing"]
    assert sorted(got.a[got.a_missing == 1]) == [2.0, 10.0]
    assert got.b.isna().sum() == got.b_missing.sum() == 3  # three sevenths are too many to fill
    assert impute.fill_group_or_overall_median(table.limit(0), ["a"]).count() == 0


def scores(spark, rows):
    kind = "experiment_id long, dataset string, model string, repeat int, fold int, split string, metric string, value double, logged_at timestamp"
    return spark.createDataFrame([(1, d, m, 0, f, s, k, v, None) for d, m, f, s, k, v in rows], kind)


def test_chart_scores(spark):
    rows = [("mean", "knn", 0, "test", "f1_macro", 0.5)] * 2 + [
        ("median", "knn", 1, "test", "balanced_accuracy", 0.25),
        ("mean", "knn", 0, "train", "f1_macro", 0.9),
        ("mean", "knn", 1, "test", "f1_macro", None),
        ("Mean", "knn", 2, "test", "f1_macro", 0.1),
        ("mean", "knn", 0, "test", "sens_dcl", 0.1),
    ]
    got = {(r.dataset, r.metric, r.fold, r.value) for r in evaluation.chart_scores(scores(spark, rows)).collect()}
    assert got == {("Media", "F1 Macro", 0, 0.5), ("Mediana", "Balanced Accuracy", 1, 0.25)}


def test_leaderboard_and_gap(spark):
    rows = [("mean", m, f, s, "f1_macro", v) for m, s, vs in [("svm", "test", (0.4, 0.6)), ("knn", "test", (0.7, 0.9)), ("knn", "train", (1.0, 1.0))] for f, v in enumerate(vs)]
    table = scores(spark, rows)
    got = {r.model: (r.n, r["mean"], r["std"], r["rank"]) for r in evaluation.leaderboard(table).collect()}
    assert got == {"knn": (2, 0.8, 0.1, 1), "svm": (2, 0.5, 0.1, 2)}
    gap = evaluation.overfit_gap(table).collect()
    assert [(r.model, round(r.gap, 6), r.overfit) for r in gap] == [("knn", 0.2, True)]


def cells(spark, rows):
    return spark.createDataFrame([("w.xlsx", "GC1-70", *r) for r in rows], "workbook string, sheet_name string, row_idx int, col_idx int, value string")


def test_blank_rows_and_headers(spark):
    sheet = cells(spark, [(2, 0, "name"), (2, 1, "score"), (5, 0, "clock"), (5, 1, "3"), (5, 2, "?")])
    dense = {(r.row_idx, r.col_idx): r.value for r in sheets.drop_blank_rows(sheet).collect()}
    assert dense == {(0, 0): "name", (0, 1): "score", (1, 0): "clock", (1, 1): "3", (1, 2): "?"}
    named = {(r.row_idx, r.column_name, r.value) for r in sheets.promote_header(sheet).collect()}
    assert named == {(5, "name", "clock"), (5, "score", "3"), (5, None, "?")}
