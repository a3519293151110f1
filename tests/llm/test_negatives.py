"""Hard-negative mining against a plain search. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cogniframe.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, width int"


def brute(rows, chosen, positives, count, least, most):
    rows = list(dict.fromkeys((i, tuple(v), l) for i, v, l in rows if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)))
    whole = [np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for _, v, _ in rows]
    out = []
    for (a, v, label), x in zip(rows, whole):
        if not chosen(a):
            continue
        ranked = sorted((-int(x @ y), b, other) for (b, w, other), y in zip(rows, whole) if b != a and len(w) == len(v))
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [(b, -s) for s, b, other in ranked if other != label and least * -p <= 100 * -s <= most * -p][:count]
            out += [(a, positive, k + 1, b, -p, s) for k, (b, s) in enumerate(fit)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(8)
    base = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    near = lambda: [x + rng.gauss(0, 0.4) for x in rng.choice(base)]
    rows = [(i, near(), rng.randint(0, 2)) for i in range(400)]
    rows += [(i, [1.0] + [0.0] * 5, i % 2) for i in range(400, 460)]  # one vector many times
    rows += [(460, None, 1), (461, [1.0, None] + [0.0] * 4, 1), (462, [math.nan] * 6, 1), (463, [math.inf] + [0.0] * 5, 1), (464, near(), None)]
    rows += [(465, [0.5, 0.5], 0), (466, [0.5, 0.25], 0), (467, [0.4, 0.3], 1), (468, [], 1), (470, [0.0] * 6, 7)]
    return rows + rows[:20]


@pytest.mark.parametrize("positives,count,least,most", [(5, 3, 50, 95), (2, 7, 0, 100), (4, 1, 90, 90)])
def test_negatives_match_a_plain_search(spark, vectors, monkeypatch, positives, count, least, most):
    monkeypatch.setattr(negatives, "BLOCK", 50)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 16)
    table = spark.createDataFrame([(*r, "x", 3) for r in vectors], SCHEMA)
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, positives, count, least, most)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute(vectors, lambda i: i % 5 == 0, positives, count, least, most)


def test_tables_without_anchors_or_rows(spark, vectors):
    table = spark.createDataFrame([(*r, "x", 3) for r in vectors[:9]], SCHEMA)
    assert negatives.hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") > 0).count() == 0
