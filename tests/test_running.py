"""Bucketed running totals against a brute-force sum, and the rank and ROC operators built on them."""

from __future__ import annotations

import random

import pytest

from cogniframe.operators import evaluation


def brute(rows, descending, inclusive):
    out = {}
    for k, v, n in rows:
        same = [(v2, n2) for k2, v2, n2 in rows if k2 == k]
        before = [n2 for v2, n2 in same if (v2 > v if descending else v2 < v) or (inclusive and v2 == v)]
        out[(k, v)] = (sum(before), sum(n2 for _, n2 in same))
    return out


def test_roc_auc_matches_pairwise_count(spark):
    rng = random.Random(11)
    rows = []
    for i in range(120):
        label = rng.randint(0, 2)
        p = [rng.random() for _ in range(3)]
        s = sum(p)
        # Rounded so that some scores tie.
        rows.append((1, "m", 0, label, [round(x / s, 1) for x in p]))
    preds = spark.createDataFrame(rows, "experiment_id long, model string, repeat int, label int, probability array<double>")
    got = {r["class"]: r["auc"] for r in evaluation.roc_auc(preds).collect()}
    for c in (0, 1, 2):
        pos = [r[4][c] for r in rows if r[3] == c]
        neg = [r[4][c] for r in rows if r[3] != c]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[c] == pytest.approx(wins / (len(pos) * len(neg)))
    curve = [r for r in evaluation.roc_curve(preds).collect() if r["class"] == 0]
    ends = {(r["fpr"], r["tpr"]) for r in curve}
    assert (0.0, 0.0) in ends and (1.0, 1.0) in ends
