"""Removes passages of several lines that occur in more than one place.

A passage has at least two lines and eight words. Texts are first cut into chunks: a
rolling hash over the hashes of neighbouring lines ends a chunk after each line where it
is lower than on both sides, so a long passage is cut alike wherever it stands. Spark
finds the chunks whose hashes several documents share and groups them by their bytes;
those that an earlier document holds are removed.

Then windows, the shortest passages from every line on and up to every line, find what
chunks miss: passages that hold no whole chunk, and the first and last lines of the
others. Windows within a removed chunk are not looked up again. They are compared by
128-bit digests. The document with the smallest id keeps its first copy of a passage.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.llm.store import stored
from cogniframe.session import discard
from cogniframe.llm.words import Piece, mix, pieces, run_hashes, span_hashes

MIN_LINES, MIN_WORDS = 2, 8
KEY_BYTES = 16


def chunks(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """First line of every chunk, and the line after its last; lines count through the piece."""
    starts, ends, first = piece.lines()
    hashes = span_hashes(piece.data, starts, ends)
    before = np.zeros_like(hashes)
    before[1:] = hashes[:-1]
    before[first[:-1]] = 0
    rolling = mix(hashes + before * np.uint64(0x9E3779B97F4A7C15))
    cut = np.zeros(len(rolling) + 1, bool)
    cut[2:-2] = (rolling[1:-2] < rolling[:-3]) & (rolling[1:-2] < rolling[2:-1]) if len(rolling) > 3 else False
    cut[first] = True
    bounds = np.flatnonzero(cut)
    return bounds[:-1], bounds[1:]


def windows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shortest passages from every line on and up to every line, given the number of words before each line and in all."""
    n = len(words) - 1
    line = np.arange(n)
    after = np.maximum(line + MIN_LINES, np.searchsorted(words, words[:-1] + MIN_WORDS))
    before = np.minimum(line + 1 - MIN_LINES, np.searchsorted(words, words[1:] - MIN_WORDS, "right") - 1)
    return np.concatenate([line, before]), np.concatenate([after, line + 1])


def _passages(piece: Piece, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each run of lines ``[a, b)`` lies in one text and is long enough for a passage."""
    starts, _, first = piece.lines()
    words = np.append(np.searchsorted(piece.starts, starts), len(piece.starts))
    good = (a >= 0) & (b <= len(starts)) & (b - a >= MIN_LINES)
    a, b = np.where(good, a, 0), np.where(good, b, 0)
    return good & (b <= first[np.searchsorted(first, a, "right")]) & (words[b] - words[a] >= MIN_WORDS)


class Chunks:
    """The chunks of a piece of texts that are passages: text, first line, line after the last, hash and bytes."""

    def __init__(self, piece: Piece):
        starts, ends, first = piece.lines()
        a, b = chunks(piece)
        good = _passages(piece, a, b)
        self.a, self.b = a[good], b[good]
        self.owner = np.searchsorted(first, self.a, "right") - 1
        self.hashes = run_hashes(span_hashes(piece.data, starts, ends), self.a, self.b).view(np.int64)
        self._from, self._to, self._data = starts[self.a], ends[self.b - 1], piece.data
        self.bounds = np.searchsorted(self.owner, np.arange(len(piece) + 1))

    def text(self, k: int) -> bytes:
        return self._data[self._from[k] : self._to[k]].tobytes()

    def among(self, listed: pa.Array) -> np.ndarray:
        """Which chunks stand, byte for byte, in the list of their text."""
        found = np.zeros(len(self.a), bool)
        for i in np.flatnonzero(np.diff(self.bounds)):
            if listed[i].is_valid:
                texts = set(listed[i].as_py())
                found[self.bounds[i] : self.bounds[i + 1]] = [self.text(k) in texts for k in range(self.bounds[i], self.bounds[i + 1])]
        return found


def passage_windows(piece: Piece, removed: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first line, line after the last, and key of all windows that are passages, in order.

    Windows within one of the ``removed`` chunks are left out. Keys derive from 128-bit
    digests of the lines, so that only equal lines have equal keys.
    """
    starts, ends, first = piece.lines()
    a, b = windows(np.append(np.searchsorted(piece.starts, starts), len(piece.starts)))
    good = _passages(piece, a, b)
    a, b = np.divmod(np.unique(a[good] * (len(starts) + 1) + b[good]), len(starts) + 1)
    if removed is not None and len(removed[0]):
        chunk = np.searchsorted(removed[0], a, "right") - 1
        outside = (chunk < 0) | (b > removed[1][chunk])
        a, b = a[outside], b[outside]
    data = piece.data.tobytes()
    digests = b"".join(blake2b(data[x:y], digest_size=KEY_BYTES).digest() for x, y in zip(starts.tolist(), ends.tolist()))
    halves = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    keys = np.column_stack([run_hashes(halves[:, k], a, b) for k in (0, 1)])
    return np.searchsorted(first, a, "right") - 1, a, b, np.ascontiguousarray(keys).view(f"V{KEY_BYTES}").ravel()


def _copies(a: list[int], b: list[int], keys: list[bytes], doomed: set[bytes]) -> list[tuple[int, int]]:
    """Runs of lines to remove from one text: doomed ones, and those that stand before in full."""
    ended: dict[bytes, int] = {}
    return [(x, y) for x, y, key in zip(a, b, keys) if key in doomed or ended.setdefault(key, y) <= x]


def _with(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """``docs`` with the lists that ``_per_document`` made; null where a document has none."""
    return docs.join(lists, docs["doc_id"] == lists["found_id"], "left").drop("found_id")


def _per_document(found: DataFrame, value: str, name: str) -> DataFrame:
    return stored(found.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_set(value).alias(name)), name)


def _held_before(found: DataFrame, value: str, name: str) -> DataFrame:
    """Per document, the values that a document with a smaller id holds too; the stored table ``found`` is used up."""
    repeated = found.groupBy(value).agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last")
    keepers = stored(repeated.drop("last"), f"{name}-keepers")
    held = _per_document(found.join(keepers, value).where("doc_id > keeper"), value, name)
    discard(found, keepers)
    return held


def repeated_chunks(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """(found_id, removed_chunks): the chunks of each document that an earlier one holds, equal in every byte.

    Hashes only choose which chunks to compare: fewer ``hash_bits`` mean more comparisons and the same result.
    """

    def hashes(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for piece in pieces(batch["text"]):
                found = Chunks(piece)
                yield pa.record_batch([pa.array(ids[piece.rows][found.owner], pa.int64()), pa.array(found.hashes >> (64 - hash_bits))], names=["doc_id", "hash"])

    def texts(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for piece in pieces(batch["text"]):
                found, listed = Chunks(piece), batch["shared_hashes"].slice(piece.rows.start, len(piece))
                short = found.hashes >> (64 - hash_bits)
                shared = [k for i in np.flatnonzero(np.diff(found.bounds)) for k in found.bounds[i] + np.flatnonzero(np.isin(short[found.bounds[i] : found.bounds[i + 1]], listed[i].values.to_numpy()))]
                yield pa.record_batch([pa.array(ids[piece.rows][found.owner[shared]], pa.int64()), pa.array([found.text(k) for k in shared], pa.binary())], names=["doc_id", "chunk"])

    found = stored(docs.mapInArrow(hashes, "doc_id long, hash long"), "chunk-hashes")
    shared = found.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last")).where("least < last").select("hash")
    lists = _per_document(found.join(shared, "hash"), "hash", "shared_hashes")
    discard(found)
    candidates = stored(_with(docs, lists).where("shared_hashes is not null").mapInArrow(texts, "doc_id long, chunk binary"), "shared-chunks")
    discard(lists)
    return _held_before(candidates, "chunk", "removed_chunks")


def remove_repeated_lines(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """All columns of ``docs`` with repeated passages cut out of ``text``, and ``removed_lines``.

    ``n_chars``, where there is such a column, is set to the new length. The smallest
    ``doc_id`` keeps its first copy of a passage. Null and empty texts stay as they
    are. Rows that share an id share their passages and are treated alike. A column
    ``removed_lines`` of ``docs`` is replaced. ``hash_bits`` is that of ``repeated_chunks``.
    """

    def find(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for piece in pieces(batch["text"]):
                found = Chunks(piece)
                removed = found.among(batch["removed_chunks"].slice(piece.rows.start, len(piece)))
                owner, _, _, keys = passage_windows(piece, (found.a[removed], found.b[removed]))
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * KEY_BYTES
                column = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(keys.tobytes())])
                yield pa.record_batch([pa.array(ids[piece.rows][owner], pa.int64()), column], names=["doc_id", "passage"])

    texts = docs.select("doc_id", "text").where("doc_id is not null")
    whole = repeated_chunks(texts, hash_bits)
    found = stored(_with(texts, whole).mapInArrow(find, "doc_id long, passage binary"), "passage-windows")
    edges = _held_before(found, "passage", "removed_windows")

    counted = "removed_lines"
    keep = [c for c in docs.columns if c.lower() != counted]
    mark = "_"
    while any(c.lower().startswith(mark) for c in keep):
        mark += "_"

    def remove(batches):
        for batch in batches:
            by_chunk, by_window, texts, removed = batch[f"{mark}chunks"], batch[f"{mark}windows"], [], []
            for piece in pieces(batch["text"]):
                starts, ends, first = piece.lines()
                found = Chunks(piece)
                whole = found.among(by_chunk.slice(piece.rows.start, len(piece)))
                covered = np.zeros(len(starts) + 1, np.int64)
                covered[found.a[whole]] += 1
                covered[found.b[whole]] -= 1
                covered = np.cumsum(covered[:-1]) > 0
                owner, a, b, keys = passage_windows(piece)
                a, b, keys = a.tolist(), b.tolist(), keys.tolist()
                for i, (low, high) in enumerate(pairwise(np.searchsorted(owner, np.arange(len(piece) + 1)).tolist())):
                    row = piece.rows.start + i
                    gone = covered[first[i] : first[i + 1]]
                    for x, y in _copies(a[low:high], b[low:high], keys[low:high], set(by_window[row].as_py() or ())):
                        gone[x - first[i] : y - first[i]] = True
                    n = int(gone.sum())
                    left = first[i] + np.flatnonzero(~gone) if n else ()
                    texts.append(b"\n".join(piece.data[starts[k] : ends[k]].tobytes() for k in left).decode() if n else batch["text"][row].as_py())
                    removed.append(n)
            new = pa.array(texts, pa.string())
            columns = {c: batch[c] for c in keep} | {"text": new}
            for c in keep:
                if c.lower() == "n_chars":
                    lengths = pa.compute.utf8_length(new)
                    columns[c] = pa.compute.if_else(pa.array(np.array(removed, bool)), lengths.cast(batch[c].type), batch[c])
            yield pa.record_batch([*columns.values(), pa.array(removed, pa.int32())], names=[*columns, counted])

    docs = docs.select(*(F.col(f"`{c}`") for c in keep))
    # Both lists join on the documents' own key, so that each table is shuffled once.
    joined = docs
    for lists, name in ((whole, "chunks"), (edges, "windows")):
        lists = lists.toDF(f"{mark}id", f"{mark}{name}")
        joined = joined.join(lists, F.col("doc_id") == F.col(f"{mark}id"), "left").drop(f"{mark}id")
    return joined.mapInArrow(remove, ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), f"{counted} int"]))
