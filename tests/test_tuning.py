"""Parameter search on small rows built here, and tree-prefix scoring against MLlib's own predictions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cogniframe.operators import prepare
from cogniframe.operators.sheets import SHEET
from cogniframe.plans import tuning
from cogniframe.session import job_dir


def score_like_rows(spark, per_class: int = 16):
    """Labelled rows shaped like a score table; classes shift the predictors, some values are missing."""
    rng = np.random.default_rng(7)
    rows = []
    for label in (0, 1, 2):
        for i in range(per_class):
            values = [float(v) for v in rng.normal(loc=label, scale=0.8, size=len(prepare.PREDICTORS))]
            if i % 5 == 0:
                values[3] = None
            rows.append(("book", f"S{label}_{i}", label, *values))
    # A repeated predictor vector under another key: both rows must be scored.
    rows.append(("book", "S0_copy", 0, *rows[1][3:]))
    schema = "workbook string, sheet_name string, label int, " + ", ".join(f"{c} double" for c in prepare.PREDICTORS)
    return spark.createDataFrame(rows, schema)


def model_inputs(spark):
    rows = score_like_rows(spark)
    fitted = prepare.fit_preprocessing(rows, prepare.PREDICTORS)
    x = prepare.apply_preprocessing(rows, fitted, prepare.PREDICTORS, scale=False)
    x = x.select(*SHEET, "label", F.array(*prepare.PREDICTORS).alias("x"))
    return prepare.balanced_weights(x, "label").cache()


def test_shared_fits_group_equivalent_candidates():
    lin = tuning.shared_fits("svm_linear", tuning.candidates(tuning.GRIDS["svm_linear"]), 18)
    assert len(lin) == 5 and all(len(m) == 5 for _, m in lin)
    rbf = tuning.shared_fits("svm_rbf", tuning.candidates(tuning.GRIDS["svm_rbf"]), 18)
    assert len(rbf) == 20  # scale and auto share a fit
    rf = tuning.shared_fits("random_forest", tuning.candidates(tuning.GRIDS["random_forest"]), 18)
    assert len(rf) == 9 and all(fit["trees"] == 200 for fit, _ in rf)
    gb = tuning.shared_fits("gradient_boosting", tuning.candidates(tuning.GRIDS["gradient_boosting"]), 18)
    assert len(gb) == 36 and all(fit["stages"] == 100 and fit["features"] == "sqrt" for fit, _ in gb)
    assert sorted(c for _, m in gb for c, _ in m) == list(range(108))


SMALL_GRIDS = {
    "svm_linear": [("C", [0.1, 1]), ("gamma", ["scale", 0.1])],
    "random_forest": [("depth", [2]), ("trees", [3, 5]), ("leaf", [1]), ("split", [2])],
    "gradient_boosting": [("stages", [2, 3]), ("rate", [0.1]), ("depth", [2]), ("leaf", [1]), ("subsample", [0.8])],
}


def test_nested_cross_validation_small(spark):
    rows = score_like_rows(spark)
    grids = {"svm_linear": [("C", [1]), ("gamma", ["scale", 0.1])]}
    out = tuning.run_nested_cross_validation(rows, job_dir(spark, "nested_test"), grids, outer_k=3, inner_k=2).collect()
    assert len(out) == 8
    # Both candidates give the same linear SVM, so the first is chosen.
    assert {r["final_params"] for r in out} == {"C=1, gamma=scale"}
    params = {m: {tuning.params_text(p) for p in tuning.candidates(g)} for m, g in grids.items()}
    for r in out:
        assert r["final_params"] in params[r["model"]]
        assert r["std"] >= 0.0 and 0.0 <= r["mean"] <= 1.0
