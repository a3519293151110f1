"""Rank tests and classification metrics on worked examples with known values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cogniframe.operators import evaluation


def three_groups(spark):
    rows = [("x", g, float(v)) for g, vals in ((0, (1, 2, 3)), (1, (4, 5, 6)), (2, (7, 8, 9))) for v in vals]
    return spark.createDataFrame(rows, "variable string, group int, value double")


def confusion_rows(spark):
    # Confusion rows by actual class: (8, 2, 0), (1, 6, 1), (0, 1, 3).
    cells = {(0, 0): 8, (0, 1): 2, (1, 0): 1, (1, 1): 6, (1, 2): 1, (2, 1): 1, (2, 2): 3}
    rows = [(1, "m", 0, 0, label, pred) for (label, pred), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "experiment_id long, model string, repeat int, fold int, label int, prediction int")


def test_fold_metrics(spark):
    r = evaluation.fold_metrics(confusion_rows(spark)).first()
    assert (r["sens_control"], r["sens_dcl"], r["sens_demencia"]) == pytest.approx((0.8, 0.75, 0.75))
    assert (r["spec_control"], r["spec_dcl"], r["spec_demencia"]) == pytest.approx((0.916667, 0.785714, 0.944444), abs=1e-6)
    assert r["f1_macro"] == pytest.approx(0.765996, abs=1e-6)
    assert r["balanced_accuracy"] == pytest.approx(0.766667, abs=1e-6)
    assert r["mcc"] == pytest.approx(0.642626, abs=1e-6)


def test_metrics_with_absent_class(spark):
    rows = [(1, "m", 0, 0, 0, 0), (1, "m", 0, 0, 1, 0), (1, "m", 0, 0, 1, 1)]
    df = spark.createDataFrame(rows, "experiment_id long, model string, repeat int, fold int, label int, prediction int")
    r = evaluation.fold_metrics(df).first()
    assert r["sens_demencia"] == 0.0
    assert r["balanced_accuracy"] == pytest.approx(0.75)
    assert r["f1_macro"] == pytest.approx((2 / 3 + 2 / 3) / 2)


def test_roc_auc_ties(spark):
    probs = [(0, [0.9, 0.05, 0.05]), (0, [0.6, 0.2, 0.2]), (1, [0.6, 0.2, 0.2]), (1, [0.2, 0.4, 0.4])]
    rows = [(1, "m", 0, i, 0, lab, 0, p) for i, (lab, p) in enumerate(probs)]
    df = spark.createDataFrame(
        rows, "experiment_id long, model string, repeat int, subject_id long, fold int, label int, prediction int, probability array<double>"
    )
    # Class 1 scores are 0.05, 0.2, 0.2, 0.4 for labels 0, 0, 1, 1: one tie across the classes.
    aucs = {r["class"]: r["auc"] for r in evaluation.roc_auc(df).collect()}
    assert aucs[1] == pytest.approx(0.875)
    assert aucs[2] is None
    curve = evaluation.roc_curve(df).where(F.col("class") == 1).orderBy(F.col("threshold").desc_nulls_first()).collect()
    assert curve[0]["threshold"] is None and curve[0]["fpr"] == 0.0
    fprs = [r["fpr"] for r in curve]
    assert fprs == sorted(fprs)
