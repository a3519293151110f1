"""Importance resampling against a plain Python version. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from cogniframe.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, weight string, rank int, n_words string"


def features(text, longest):
    w = WORD.findall((text or "").translate(LOWER))
    return len(w), w + [f"{a} {b}" for a, b in zip(w, w[1:])] * (longest - 1)


def brute(docs, target, longest, buckets, least, percent):
    bucket = lambda f: crc32(f.encode()) % buckets
    found = {i: features(t, longest) for i, t in docs}
    s = Counter(bucket(f) for _, x in found.values() for f in x)
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    out = {}
    for i, (n, x) in found.items():
        weight = sum(gain(bucket(f)) for f in x) // len(x) if x else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in out if out[i][0] >= least), key=lambda i: (-out[i][3], i))
    for k, i in enumerate(order[: percent * len(order) // 100]):
        out[i][4] = k + 1
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    common, rare = ["the", "OF", "a1", "é", "Ünd"], [f"w{k}" for k in range(900)]
    make = lambda n: "".join(rng.choice(rng.choice([common, rare])) + rng.choice([" ", "-", "\n", "_ "]) for _ in range(n))
    docs = [make(rng.randint(0, 60)) for _ in range(300)] + [None, "", " . ", "word" * 700_000, make(400_000)]
    docs += docs[:9]
    return [(3 * i - 50, t) for i, t in enumerate(docs)], [make(30) + " w1 w2 w3" * 4 for _ in range(20)] + [None]


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (2, 70_000)])
def test_weights_and_draw_match_brute_force(spark, texts, longest, buckets):
    docs, target = texts
    table = spark.createDataFrame([(*d, "x", 1, "y") for d in docs], SCHEMA)
    got = resample.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets, 20, 30)
    wanted = brute(docs, target, longest, buckets, 20, 30)
    rows = got.collect()
    assert len(rows) == len(docs) and got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: list(r)[1:] for r in rows} == wanted


def test_head_and_tail_give_the_same_buckets():
    text = b"one two three Two one two"
    head = [b"one", b"two", b"one two"]
    plain = resample.feature_buckets(text, 2, 999, resample.States(), {})
    states = resample.States((f, crc32(f)) for f in head[:2])
    known = resample.feature_buckets(text, 2, 999, states, {b"one two": crc32(b"one two") % 999})
    assert plain[0] == known[0] == 6 and plain[1].tolist() == known[1].tolist() and len(plain[1]) == 11 and len(states) == 2


def test_empty_tables_and_repeated_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample.resample(empty, empty).count() == 0
    rows = spark.createDataFrame([(1, "a b c", "x", 1, "y")] * 3, SCHEMA)
    got = resample.resample(rows, empty, least_words=1, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3] and len({r.score for r in got}) == 1
