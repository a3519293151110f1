"""Secret scan: credential patterns, and literals assigned to sensitive names.

Besides three fixed patterns the scan lexes assignments in source code and
configuration (``name = "literal"``, ``name: literal``, ``"name": "literal"``,
``name: type = "literal"``, ``table["name"] = "literal"``),
follows constants from name to name, and scores each literal by how sensitive
the names are that it reaches.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")

_TYPE = r"""[&*]?[A-Za-z_](?:[\w.]|::)*+(?:\[[^\n=:"']*\]|<[^\n=:"']*>)?\??"""
#: A type between a name and its operator. What follows tells it from a bare value that ends in an equals sign.
ANNOTATION = rf"""(?:\??:[\x20\t]*+{_TYPE}(?:[\x20\t]*+\|[\x20\t]*+{_TYPE})*+(?=[\x20\t]+=[\x20\t]|[\x20\t]*=[\x20\t]*["'])[\x20\t]*+)?"""
#: One assignment: a name, perhaps with a closing bracket or a type, an operator, and a quoted literal, a reference or a bare value.
PAIR = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["']?[\x20\t]*+\]?[\x20\t]*+""" + ANNOTATION + r"""(?::=|=>|=(?!=)|:(?![:/]))[\x20\t]*+"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|\$?\{?(?P<bare>[^\s"',;(){}<>]++))"""
)

#: How strongly a part of a name suggests a credential.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "apikey": 3, "token": 2, "private": 2, "auth": 2, "bearer": 2, "signing": 2, "encryption": 2,
    "access": 1, "key": 1, "client": 1, "session": 1, "salt": 1, "pass": 2,
}
#: Words that make a following "key" a credential, and how strongly the two suggest one together.
KEY_OWNERS, OWNED_KEY = {"api", "ssh", "rsa", "gpg", "pgp", "master", "account", "storage"}, 3
#: Values that stand for a secret without being one.
PLACEHOLDERS = re.compile(r"(?i)^(?:x+|\*+|<.*>|\$.*|%.*%|none|null|true|false|changeme|example.*|your[-_].*|placeholder.*)$")
MIN_SCORE = 5.0
MIN_LENGTH = 8

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long"


def name_score(name: str) -> int:
    """Sum of the weights of a name's parts, split at punctuation and capitals."""
    parts = [p.lower() for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    owned = any(a in KEY_OWNERS and b == "key" for a, b in pairwise(parts))
    return sum(SENSITIVE.get(p, 0) for p in parts) + owned * (OWNED_KEY - SENSITIVE["key"])


def literal_score(value: str) -> float:
    """Bits of entropy per character plus one point for each further character class."""
    if len(value) < MIN_LENGTH or PLACEHOLDERS.match(value) or re.search(r"\s", value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(c / len(value) * math.log2(c / len(value)) for c in counts.values())
    classes = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return entropy + classes - 1


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    found: dict[tuple[int, int], int] = {}
    constants: dict[str, tuple[str, int, int]] = {}
    for m in PAIR.finditer(text):
        group = m.lastgroup
        value, start, end = m[group], *m.span(group)
        if group == "bare":
            value, start, end = constants.get(value.removesuffix("}"), (value, start, end))
        constants[m["name"]] = value, start, end
        if score := name_score(m["name"]):
            found[start, end] = max(score, found.get((start, end), 0))
    return [span for span, score in found.items() if (worth := literal_score(text[slice(*span)])) and score + worth >= MIN_SCORE and score >= 2]


def scan(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, kind, end) of the pattern matches, and of the further assigned literals."""
    if not text:
        return [], []
    base = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    more = []
    if ":" in text or "=" in text:
        assigned = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_LENGTH]
        base += [(a, 0, b) for a, b in assigned]
        known = sorted((a, b) for a, _, b in base)
        starts, reach = [a for a, _ in known], list(accumulate((b for _, b in known), max))
        for a, b in assigned_literals(text):
            before = bisect_right(starts, a)
            if not before or reach[before - 1] < b:  # no match that starts by a reaches b
                more.append((a, 3, b))
    return sorted(base), more


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets as ``kind:start:end`` in code points.

    ``base_sha256`` digests the pattern matches, ``spans`` lists these and the
    assigned literals by start, then kind. A null or empty text has none. Repeated
    rows each give a row; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                base, more = scan(text.as_py())
                n = Counter(k for _, k, _ in base)
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                rows.append((doc_id, n[0], n[1], n[2], digest, _written(base + more), len(more)))
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=[f.split()[0] for f in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
