"""Language identification with averaged subword embeddings.

A text's letter groups of one to four characters are hashed to embeddings; their
average feeds a linear softmax. Both are trained by stochastic gradient descent
on a bounded sample. After training, an embedding times the softmax weights is a
constant, so prediction adds up one small table row per letter group.

Scores are calibrated by a temperature fitted on rows kept out of training, and a
text is rejected when its score falls below a threshold set on the same rows.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.llm.samples import per_class

SAMPLE_PER_LANGUAGE = 700
BUCKETS = 1 << 15
DIMENSIONS, EPOCHS, RATE = 16, 8, 0.5
FALSE_REJECTIONS, MAX_THRESHOLD = 0.001, 0.5
UNKNOWN = "und"
PIECE_CHARS = 1 << 18
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _codes(text: str) -> np.ndarray:
    """Code points in lower case, with 0 for all but letters and at both ends."""
    codes = np.frombuffer(("\0" + text.lower() + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_letters()[codes], codes, np.uint32(0))


def _groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and start of every letter group; a group may start or end with one word bound."""
    solid = codes != 0
    mixed = [codes * m for m in _MULTIPLIERS]
    buckets, starts = [], []
    for size in range(1, 5):
        n = len(codes) - size + 1
        if n <= 0:
            break
        total = mixed[0][:n] + np.uint32(size * 0x632BE5AB & 0xFFFFFFFF)
        ok = solid[:n].copy() if size < 3 else solid[1 : n + 1].copy()
        for k in range(1, size):
            total = (total ^ (total >> np.uint32(15))) + mixed[k][k : k + n]
        if size == 2:
            ok |= solid[1 : n + 1]
        if size == 4:
            ok &= solid[2 : n + 2]
        at = np.flatnonzero(ok)
        total = total[at] * np.uint32(0x2C1B3C6D)
        buckets.append((total >> np.uint32(17)).astype(np.int32))
        starts.append(at)
    return np.concatenate(buckets), np.concatenate(starts)


def text_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's letter groups with their shares."""
    total = np.zeros(BUCKETS, np.int64)
    for a in range(0, len(text), PIECE_CHARS):
        total += np.bincount(_groups(_codes(text[a : a + PIECE_CHARS]))[0], minlength=BUCKETS)
    at = np.flatnonzero(total)
    return at.astype(np.int32), (total[at] / max(total.sum(), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    """``table`` holds each bucket's part of the class scores; ``threshold`` is the least accepted score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated class probabilities of every text, and whether it has a letter."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        i = 0
        while i < len(texts):
            j, size = i, 0
            while j < len(texts) and (j == i or size + len(texts[j] or "") <= PIECE_CHARS):
                size += len(texts[j] or "")
                j += 1
            for codes, bounds in self._pieces(texts[i:j]):
                buckets, starts = _groups(codes)
                owner = np.searchsorted(bounds, starts, "right") - 1
                counts[i:j] += np.bincount(owner, minlength=j - i)[: j - i]
                for k in range(len(self.languages)):
                    sums[i:j, k] += np.bincount(owner, self.table[k][buckets], j - i)[: j - i]
            i = j
        return _softmax((sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature), counts > 0

    @staticmethod
    def _pieces(texts: list[str | None]):
        """Code points of some short texts together, or of one long text in parts."""
        if len(texts) == 1:
            text = texts[0] or ""
            for a in range(0, max(len(text), 1), PIECE_CHARS):
                yield _codes(text[a : a + PIECE_CHARS]), np.zeros(1, np.int64)
            return
        lowered = [(t or "").lower() for t in texts]
        yield _codes("\0\0".join(lowered)), np.concatenate([[0], np.cumsum([len(t) + 2 for t in lowered])[:-1]])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True, initial=-np.inf))
    return x / x.sum(-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], seed: int = 7) -> LanguageModel:
    """Trains on four fifths of the rows and calibrates on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    test, train = order[::5], np.setdiff1d(order, order[::5])
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = max(1, EPOCHS * len(train)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(train):
            at, share = rows[i]
            if not len(at):
                continue
            rate = RATE * (1 - step / steps)
            mean = share @ vectors[at]
            error = -_softmax(mean @ weights + bias)
            error[labels[i]] += 1
            pull = weights @ error
            weights += rate * np.outer(mean, error)
            bias += rate * 0.1 * error
            vectors[at] += (rate * len(at) ** 0.5) * share[:, None] * pull
            step += 1
    table = vectors @ weights
    scores = np.array([share @ table[at] + bias for at, share in (rows[i] for i in test)]).reshape(len(test), len(languages))
    truth = labels[test]

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(test)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.1, 10, 60), key=loss) if len(test) else 1.0
    right = [p.max() for p, t in zip(_softmax(scores / temperature), truth) if p.argmax() == t]
    threshold = min(MAX_THRESHOLD, float(np.quantile(right, FALSE_REJECTIONS))) if right else 0.0
    return LanguageModel(languages, np.ascontiguousarray(table.T), bias, float(temperature), threshold)


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns the values of ``lang`` from rows (doc_id, text, lang).

    About ``sample_per_language`` rows of each language are used, each as a whole
    and as a short excerpt. Rows without text or language are left out.
    """
    rows = per_class(labelled.where("lang is not null and text is not null"), "lang", sample_per_language)

    def run(batches):
        for batch in batches:
            out = []
            for doc_id, lang, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "lang", "text"))):
                middle = len(text) // 2
                for part in (text, text[middle : middle + 60]):
                    at, share = text_counts(part)
                    out.append((doc_id, lang, at.tobytes(), share.tobytes()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.binary(), pa.binary()))], names=["doc_id", "lang", "at", "share"])

    sample: pd.DataFrame = rows.select("doc_id", "lang", "text").mapInArrow(run, "doc_id long, lang string, at binary, share binary").toPandas()
    sample = sample.sort_values(["doc_id", "at"], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    pairs = [(np.frombuffer(a, np.int32), np.frombuffer(s, np.float32)) for a, s in zip(sample["at"], sample["share"])]
    return fit(pairs, sample["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(int), languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    Every text is read whole. Without a letter (null and empty texts too) the language
    is ``und`` with score 0, and the text is rejected. Ties go to the language first
    in the alphabet. Columns of these three names are replaced.
    """
    added = {"lang_pred", "score", "rejected"}
    keep = [c for c in docs.columns if c.lower() not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            model = shared.value
            if model.languages:
                p, known = model.probabilities(batch["text"].to_pylist())
            else:
                p, known = np.zeros((batch.num_rows, 1)), np.zeros(batch.num_rows, bool)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(known, p.argmax(1), -1)]
            score = np.where(known, p.max(1), 0.0)
            arrays = [*(batch[c] for c in keep), pa.array(names, pa.string()), pa.array(score), pa.array(~known | (score < model.threshold))]
            yield pa.record_batch(arrays, names=[*keep, "lang_pred", "score", "rejected"])

    docs = docs.select(*(F.col(f"`{c}`") for c in keep))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), "lang_pred string", "score double", "rejected boolean"])
    return docs.mapInArrow(run, schema)
