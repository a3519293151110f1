"""Quality rules by line labelling: a linear-chain conditional random field.

Every line of a text is content or boilerplate. The field scores a line by its
shape and by its neighbour's label; Viterbi decoding finds the best sequence,
and the share of words in content lines decides whether the document stays.

Only documents are labelled, so training starts with each line taking its
document's label and then lets the field correct the lines of poor documents.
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

SAMPLE_PER_CLASS = 1000
CHAIN = 16
STEPS, RELABELS, RATE, DECAY = 80, 3, 0.1, 1e-3
MIN_WORDS, MAX_REPEAT_PERCENT, MIN_CONTENT = 10, 20, 0.5
WIDTH = len(shape.FEATURES)


@dataclass
class LineField:
    """Label 1 is content. ``weights`` score a scaled line; ``moves[a, b]`` the step from label a to b."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def decode(self, scores: list[float]) -> list[int]:
        """The best label sequence for a text's line scores; ties go to content."""
        (stay0, up), (down, stay1) = self.moves.tolist()
        zero, one, back = 0.0, 0.0, []
        for k, score in enumerate(scores):
            if k:
                from1, from0 = one + down, zero + stay0
                to1, to0 = one + stay1, zero + up
                back.append((from1 >= from0, to1 >= to0))
                zero, one = max(from0, from1), max(to1, to0)
            one += score
        label = int(one >= zero)
        out = [label]
        for choice in reversed(back):
            label = int(choice[label])
            out.append(label)
        return out[::-1] if scores else []


def _chains(x: np.ndarray, y: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pads texts, cut into chains of at most ``CHAIN`` lines, to arrays by (chain, line)."""
    cuts = [(a, min(a + CHAIN, end)) for start, end in zip(first, first[1:]) for a in range(start, end, CHAIN)]
    lines, labels = np.zeros((len(cuts), CHAIN, x.shape[1])), np.zeros((len(cuts), CHAIN), int)
    live = np.zeros((len(cuts), CHAIN), bool)
    for k, (a, b) in enumerate(cuts):
        lines[k, : b - a], labels[k, : b - a], live[k, : b - a] = x[a:b], y[a:b], True
    return lines, labels, live


def _gradient(scores: np.ndarray, moves: np.ndarray, labels: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the log-likelihood for the line scores and the moves, by the forward-backward rule."""
    n, length = scores.shape
    unary = np.stack([np.zeros_like(scores), scores], 2)
    ahead, behind = np.zeros((n, length, 2)), np.zeros((n, length, 2))
    ahead[:, 0] = unary[:, 0]
    for t in range(1, length):
        step = np.logaddexp(ahead[:, t - 1, 0, None] + moves[0], ahead[:, t - 1, 1, None] + moves[1]) + unary[:, t]
        ahead[:, t] = np.where(live[:, t, None], step, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        after = unary[:, t + 1] + behind[:, t + 1]
        step = np.logaddexp(moves[:, 0] + after[:, :1], moves[:, 1] + after[:, 1:])
        behind[:, t] = np.where(live[:, t + 1, None], step, 0.0)
    whole = np.logaddexp(ahead[:, 0, 0] + behind[:, 0, 0], ahead[:, 0, 1] + behind[:, 0, 1])
    share = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None])
    up = np.where(live, labels - share, 0.0)
    pair = ahead[:, :-1, :, None] + moves + (unary[:, 1:] + behind[:, 1:])[:, :, None, :] - whole[:, None, None, None]
    both = live[:, 1:]
    expected = np.exp(np.where(both[..., None, None], pair, -np.inf)).sum((0, 1))
    seen = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    return up, seen - expected


def fit(x: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineField:
    """Fits on line features ``x``; text i has the lines ``first[i]:first[i + 1]`` and the label ``good[i]``."""
    field = LineField(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), 1.0, np.zeros((2, 2)))
    if len(good) == 0 or good.min() == good.max():
        return field
    field.mean, field.scale = x.mean(0), x.std(0) + 0.05
    y = np.repeat(good.astype(int), np.diff(first))
    scaled = np.clip((x - field.mean) / field.scale, -8, 8)
    for turn in range(RELABELS):
        lines, labels, live = _chains(scaled, y, first)
        count = live.sum()
        moment, spread = np.zeros(WIDTH + 5), np.zeros(WIDTH + 5)
        for step in range(1, STEPS + 1):
            up, moves = _gradient(lines @ field.weights + field.bias, field.moves, labels, live)
            grad = np.concatenate([np.einsum("nt,ntf->f", up, lines), [up.sum()], moves.ravel()]) / count
            grad[:WIDTH] -= DECAY * field.weights
            moment, spread = 0.9 * moment + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
            delta = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            field.weights = field.weights + delta[:WIDTH]
            field.bias += float(delta[WIDTH])
            if turn:  # at first each line stands alone, or the lines of a poor document would keep one another poor
                field.moves = field.moves + delta[WIDTH + 1 :].reshape(2, 2)
        scores = scaled @ field.weights + field.bias
        for i in np.flatnonzero(good == 0):
            a, b = first[i], first[i + 1]
            y[a:b] = field.decode(scores[a:b].tolist())
            y[a + int(np.argmin(scores[a:b]))] = 0
    return field


def _line_features(docs: DataFrame, label: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            rows = []
            for piece in pieces(batch["text"]):
                counts = shape.Shape(piece)
                x, first = shape.features(counts.line), counts.first_line
                rows += [x[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.record_batch([batch["doc_id"], batch[label].cast(pa.int32()), pa.array(rows, pa.binary())], names=["doc_id", "good", "lines"])

    return docs.select("doc_id", label, "text").mapInArrow(run, "doc_id long, good int, lines binary")


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> LineField:
    """Fits on the texts of about ``sample_per_class`` documents that ``labels`` (doc_id, quality) gives each quality, 0 and 1."""
    rows = labelled_texts(docs, labels.where(F.col("quality").isin(0, 1)), "quality", sample_per_class)
    sample: pd.DataFrame = _line_features(rows, "quality").orderBy("doc_id").toPandas()
    x = np.frombuffer(b"".join(sample["lines"]), np.float64).reshape(-1, WIDTH)
    first = np.concatenate([[0], np.cumsum([len(v) // (8 * WIDTH) for v in sample["lines"]])]).astype(int)
    return fit(x, first, sample["good"].to_numpy(int))


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


def judge_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """Word counts, rule outcome and line labels of every document.

    ``base_failed`` marks texts with fewer than 10 words or with over a fifth of
    their words in repeated five-word windows. ``kept`` also needs at least half
    the words in content lines. ``boilerplate_lines`` lists the other lines,
    counted from 0; lines without words are not judged. A null or empty text has no
    words and fails. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches):
        for batch in batches:
            parts, marked = [], []
            for piece in pieces(batch["text"]):
                counts = shape.Shape(piece)
                doc, words, first = counts.doc, counts.line["words"], counts.first_line
                scores = shared.value.emissions(shape.features(counts.line))
                content = np.zeros(len(piece))
                for i, (a, b) in enumerate(zip(first, first[1:])):
                    full = a + np.flatnonzero(words[a:b])
                    labels = np.array(shared.value.decode(scores[full].tolist()), bool)
                    content[i] = words[full][labels].sum() if len(full) else 0
                    marked.append((full[~labels] - a).tolist() if len(full) else [])
                n = doc["words"]
                failed = (n < MIN_WORDS) | (100 * doc["repeat"] > MAX_REPEAT_PERCENT * n)
                share = content / np.maximum(n, 1)
                parts.append((n, doc["chars"], doc["symbols"], doc["copied"], doc["repeat"], failed, ~failed & (share >= MIN_CONTENT), share))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            arrays = [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, kinds)), pa.array(marked, pa.list_(pa.int32()))]
            yield pa.record_batch(arrays, names=[f.split()[0] for f in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
