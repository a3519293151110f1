"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted one feature after another, over and over, on binned
features. Their sum is one lookup table per feature; further tables hold the
pairs of features that explain most of what is left. A text's score is the
logistic function of the sum of its table entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.llm import shape
from cogniframe.llm.samples import labelled_texts
from cogniframe.llm.words import pieces

SAMPLE_PER_CLASS = 6000
BINS, PAIR_BINS = 64, 12
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 6
RATE, PRIOR = 0.15, 5.0


def text_features(texts: pa.Array) -> np.ndarray:
    """Feature matrix of a text column, one row per text."""
    parts = []
    for piece in pieces(texts):
        counts = shape.Shape(piece).doc
        parts.append(np.column_stack([shape.features(counts, counts["lines"]), np.log1p(counts["words"] / np.maximum(counts["lines"], 1))]))
    return np.concatenate(parts) if parts else np.empty((0, len(shape.FEATURES) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of bins with gradient sums ``g`` and weights ``h``."""
    left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left**2 / (weight + PRIOR) + (g.sum() - left) ** 2 / (h.sum() - weight + PRIOR)
    k = int(np.argmax(gain))
    return float(gain[k] - g.sum() ** 2 / (h.sum() + PRIOR)), k + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Values by bin of a tree with three leaves."""
    cuts = {0, len(g)}
    for _ in range(2):
        edges = sorted(cuts)
        options = [(gain, a + k) for a, b in zip(edges, edges[1:]) if b - a > 1 for gain, k in [_best_split(g[a:b], h[a:b])]]
        if options:
            cuts.add(max(options)[1])
    out = np.zeros(len(g))
    edges = sorted(cuts)
    for a, b in zip(edges, edges[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + PRIOR)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a grid of bins into four rectangles."""
    G, H = np.cumsum(np.cumsum(g, 0), 1), np.cumsum(np.cumsum(h, 0), 1)
    best, where = -1.0, (1, 1)
    a, b = G[:-1, :-1], H[:-1, :-1]
    rest = [(a, b), (G[:-1, -1:] - a, H[:-1, -1:] - b), (G[-1:, :-1] - a, H[-1:, :-1] - b)]
    rest.append((G[-1, -1] - sum(x for x, _ in rest), H[-1, -1] - sum(y for _, y in rest)))
    gain = sum(x**2 / (y + PRIOR) for x, y in rest)
    where = np.unravel_index(int(np.argmax(gain)), gain.shape)
    best = float(gain[where])
    out, (i, j) = np.zeros_like(g), where
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for cols in (slice(0, j + 1), slice(j + 1, None)):
            out[rows, cols] = g[rows, cols].sum() / (h[rows, cols].sum() + PRIOR)
    return best, out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` adds one entry per table."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Boosts on rows ``x`` with labels 0 and 1; a single class gives a constant score."""
        n, width = x.shape
        edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.empty(0) for j in range(width)]
        coarse = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) if n else np.empty(0) for j in range(width)]
        p = (y.sum() + 1) / (n + 2)
        model = cls(edges, coarse, float(np.log(p / (1 - p))), [np.zeros(len(e) + 1) for e in edges], {})
        if n == 0 or y.min() == y.max():
            return model
        bins = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(edges)]
        total = np.full(n, model.base)
        for _ in range(ROUNDS):
            for j in range(width):
                if not len(edges[j]):
                    continue
                q = _sigmoid(total)
                size = len(edges[j]) + 1
                step = RATE * _tree(np.bincount(bins[j], y - q, size), np.bincount(bins[j], q * (1 - q), size))
                model.tables[j] += step
                total += step[bins[j]]
        grid = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(coarse)]

        def cells(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
            size = (len(coarse[i]) + 1, len(coarse[j]) + 1)
            at, q = grid[i] * size[1] + grid[j], _sigmoid(total)
            g, h = (np.bincount(at, w, size[0] * size[1]).reshape(size) for w in (y - q, q * (1 - q)))
            return *_quadrants(g, h), at

        usable = [j for j in range(width) if len(coarse[j])]
        ranked = sorted(((cells(i, j)[0], i, j) for i in usable for j in usable if i < j), reverse=True)
        for _ in range(PAIR_ROUNDS):
            for _, i, j in ranked[:PAIRS]:
                _, step, at = cells(i, j)
                model.pairs[i, j] = model.pairs.get((i, j), 0) + RATE * step
                total += RATE * step.ravel()[at]
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], "right"), np.searchsorted(self.coarse[j], x[:, j], "right")]
        return _sigmoid(total)


def with_features(docs: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` and ``features``, an array of doubles computed from the whole text."""

    def run(batches):
        for batch in batches:
            x = text_features(batch["text"])
            values = pa.ListArray.from_arrays(np.arange(0, x.size + 1, max(x.shape[1], 1), dtype=np.int32), x.ravel())
            yield pa.record_batch([*(batch[c] for c in keep), values], names=[*keep, "features"])

    fields = [f"`{c}` {t}" for c, t in docs.select(*keep).dtypes]
    return docs.select(*keep, "text").mapInArrow(run, ", ".join([*fields, "features array<double>"]))


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> AdditiveModel:
    """Fits on the texts of about ``sample_per_class`` documents that ``labels`` (doc_id, quality) gives each quality, 0 and 1."""
    rows = labelled_texts(docs, labels.where(F.col("quality").isin(0, 1)), "quality", sample_per_class)
    sample: pd.DataFrame = with_features(rows, "doc_id", "quality").orderBy("doc_id").toPandas()
    x = np.stack(sample["features"]) if len(sample) else np.empty((0, len(shape.FEATURES) + 1))
    return AdditiveModel.fit(x, sample["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) of every document; null and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            score = shared.value.score(text_features(batch["text"]))
            yield pa.record_batch([batch["doc_id"], pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
