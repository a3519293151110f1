"""The secret scan against plain searches on random texts. All credentials are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from cogniframe.llm import secrets

PLAIN = {
    0: (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    1: (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    2: (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
BITS = ["password", "Token", "api_key", "apiKEY", "signing_secret", "AKIA", "AKIAAB12CD34EF56GH", "=", " = ", ": ", '"', "'", "\n", " ", "é", "x9Kq2LmZ7", "deadbeef" * 4, "0a", "short", "name"]


@pytest.mark.parametrize("seed", range(40))
def test_random_texts_match_the_plain_patterns(seed):
    rng = random.Random(seed)
    text = "".join(rng.choices(BITS, k=300))
    base, more = secrets.scan(text)
    wanted = [(m.start(), kind, m.end()) for kind, (pattern, keep) in PLAIN.items() for m in re.finditer(pattern, text, re.I | re.A if kind == 0 else 0) if keep(m)]
    assert base == sorted(wanted)
    inside = lambda a, b: any(x <= a and b <= y for x, _, y in base)
    assert sorted(more) == sorted((a, 3, b) for a, b in secrets.assigned_literals(text) if not inside(a, b))
