"""Removes word passages that an earlier document holds, by recompression.

Words are renamed in rounds. A round gives neighbouring symbols x, y one joint name if
a bit of x's name is 0 and one of y's is 1. Names are hashes of what they stand for, so
every task names alike without exchanging a dictionary, and whether two symbols join
depends on them alone. Equal passages therefore get equal symbols but for a few words at
either end, where an outer neighbour can interfere.

Each passage of ``WINDOW`` words is represented by the longest symbol inside it. Spark
finds the symbols that several documents share; only passages that these represent are
compared as a whole, which settles where each one first occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.llm.store import stored
from cogniframe.session import discard
from cogniframe.llm.words import Piece, distinct_within, mix, pieces, window_hashes, window_starts

WINDOW, ROUNDS, LONGEST = 13, 2, 4
#: Words at either end of a passage whose symbols may reach outside: at most 1 in the first round and 2 in the second.
MARGIN = 3
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def rename(names: np.ndarray, sizes: np.ndarray, owner: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: joins pairs of neighbours in a text, up to ``LONGEST`` words."""
    salt = np.uint64(level)
    second = (mix(names ^ salt) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(names), bool)
    joins[:-1] = ~second[:-1] & second[1:] & (sizes[:-1] + sizes[1:] <= LONGEST) & (owner[:-1] == owner[1:])
    at = np.flatnonzero(joins)
    names, sizes = names.copy(), sizes.copy()
    names[at] = mix(names[at] * np.uint64(0x9E3779B97F4A7C15) + names[at + 1] + salt)
    sizes[at] += sizes[at + 1]
    keep = np.ones(len(names), bool)
    keep[at + 1] = False
    return names[keep], sizes[keep], owner[keep]


class Passages:
    """The windows of a piece of texts: where they start, their hashes and their symbols."""

    def __init__(self, piece: Piece):
        words = piece.word_hashes()
        owner = piece.owner()
        self.starts = np.flatnonzero(window_starts(piece.first, WINDOW)) if len(words) else np.empty(0, np.int64)
        self.owner = owner[self.starts]
        self.hashes = window_hashes(words, WINDOW)[self.starts].view(np.int64) if len(self.starts) else np.empty(0, np.int64)
        self._words, self._owner = words, owner

    def symbols(self) -> np.ndarray:
        """The symbol of every window: the longest of those surely inside, then the one with the least name."""
        names, sizes, owner = self._words, np.ones(len(self._words), np.int64), self._owner
        for level in range(1, ROUNDS + 1):
            names, sizes, owner = rename(names, sizes, owner, level)
        at = np.cumsum(sizes) - sizes
        rank, end = np.full(len(self._words), _NONE), np.zeros(len(self._words), np.int64)
        rank[at] = ((LONGEST - sizes).astype(np.uint64) << np.uint64(62)) | (names >> np.uint64(2))
        end[at] = at + sizes
        best = np.full(len(self.starts), _NONE)
        for k in range(MARGIN, WINDOW - MARGIN):
            inside = end[self.starts + k] <= self.starts + WINDOW - MARGIN
            np.minimum(best, np.where(inside, rank[self.starts + k], _NONE), out=best)
        return best.view(np.int64)


def _emit(docs: DataFrame, shared: bool) -> DataFrame:
    """(value, doc_id): the symbols of every text's windows or, if ``shared``, hashes of windows whose symbol is in ``symbols``."""

    def run(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for piece in pieces(batch["text"]):
                found = Passages(piece)
                owner, values = found.owner, found.symbols()
                if shared:
                    known = batch["symbols"].slice(piece.rows.start, len(piece))
                    keep = np.zeros(len(values), bool)
                    bounds = np.searchsorted(owner, np.arange(len(piece) + 1))
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        if b > a and known[i].is_valid:
                            keep[a:b] = np.isin(values[a:b], known[i].values.to_numpy())
                    owner, values = owner[keep], found.hashes[keep]
                owner, values = distinct_within(owner, values)
                yield pa.record_batch([pa.array(values), pa.array(ids[piece.rows][owner], pa.int64())], names=["value", "doc_id"])

    return docs.mapInArrow(run, "value long, doc_id long")


def _repeated(places: DataFrame, name: str) -> DataFrame:
    """Values found in several documents, with the smallest id."""
    return stored(places.groupBy("value").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last").drop("last"), name)


def _per_document(found: DataFrame, name: str, column: str) -> DataFrame:
    return stored(found.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_set("value").alias(column)), name)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) with each word removed that an earlier document's passage covers.

    A passage is 13 consecutive words, compared as they stand. A word goes if any
    passage over it also starts in a document with a smaller id; passages are judged
    on the given texts, not on what is left. Kept words are joined by one space. A
    null text counts as empty; shorter texts lose nothing. Passages are compared by
    64-bit hashes. Rows that share an id are treated as one document.
    """
    docs = docs.select("doc_id", "text")
    symbols = _emit(docs, shared=False)
    repeated = _repeated(symbols, "shared-symbols")
    shared = _per_document(symbols.join(repeated.select("value"), "value"), "document-symbols", "symbols")
    discard(repeated)
    windows = stored(_emit(docs.join(shared, F.col("doc_id") == F.col("found_id")), shared=True), "shared-windows")
    discard(shared)
    repeated = _repeated(windows, "repeated-windows")
    later = _per_document(windows.join(repeated, "value").where("doc_id > keeper"), "removed-windows", "windows")
    discard(windows, repeated)

    def run(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                found, data = Passages(piece), piece.data.tobytes()
                doomed = batch["windows"].slice(piece.rows.start, len(piece))
                bounds = np.searchsorted(found.owner, np.arange(len(piece) + 1))
                texts, removed = [], []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    words = data[piece.edges[i] : piece.edges[i + 1]].split()
                    gone = 0
                    if b > a and doomed[i].is_valid:
                        first = np.flatnonzero(np.isin(found.hashes[a:b], doomed[i].values.to_numpy()))
                        step = np.zeros(len(words) + 1, np.int64)
                        np.add.at(step, first, 1)
                        np.add.at(step, first + WINDOW, -1)
                        covered = np.cumsum(step[:-1]) > 0
                        gone = int(covered.sum())
                        words = [words[k] for k in np.flatnonzero(~covered).tolist()]
                    texts.append(b" ".join(words))
                    removed.append(gone)
                arrays = [batch["doc_id"].slice(piece.rows.start, len(piece)), pa.array(piece.n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.record_batch(arrays, names=["doc_id", "n_words", "n_removed", "text"])

    joined = docs.join(later, F.col("doc_id") == F.col("found_id"), "left").select("doc_id", "text", "windows")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
