"""Vectorised words, lines and hashes of whole Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters; in
UTF-8 that equals runs of such code points. Texts are processed in pieces of a
few megabytes, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over a 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * PIECE_BYTES), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) > 4 * PIECE_BYTES:
            return have
        _powers[name] = have
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``, which must be in order and not overlap."""
    out = np.empty(len(starts), np.uint64)
    table = _LOWER if fold_case else _BYTE
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        n = high - low
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[low:high]] * _power("up", _BASE, n), out=total[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((total[b] - total[a]) * _power("down", _INVERSE, n + 1)[a] + (b - a).astype(np.uint64))
        i = j
    return out


class Piece:
    """Some consecutive texts of a batch as bytes, with their word bounds.

    ``rows`` is the slice of the batch; ``edges`` holds the byte offset where each
    text starts (and a last end); ``first`` the index of each text's first word.
    """

    def __init__(self, data: np.ndarray, edges: np.ndarray, rows: slice):
        self.data, self.edges, self.rows = data, edges, rows
        solid = ~SPACE[data]
        head, tail = solid.copy(), solid.copy()
        head[1:] &= ~solid[:-1]
        tail[:-1] &= ~solid[1:]
        full = edges[1:] > edges[:-1]
        head[edges[:-1][full]] = solid[edges[:-1][full]]
        tail[edges[1:][full] - 1] = solid[edges[1:][full] - 1]
        self.starts = np.flatnonzero(head)
        self.ends = np.flatnonzero(tail) + 1
        self.first = np.searchsorted(self.starts, edges)

    def __len__(self) -> int:
        return len(self.edges) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, fold_case)

    def owner(self) -> np.ndarray:
        """The text, counted within the piece, that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.n_words)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every ``\\n``-separated line, and the index of each text's first line.

        A text has one line more than it has line feeds; the empty text has one empty line.
        """
        breaks = np.flatnonzero(self.data == 10)
        where = np.searchsorted(breaks, self.edges)
        n = len(breaks) + len(self)
        first = where + np.arange(len(self) + 1)
        starts, ends = np.empty(n, np.int64), np.empty(n, np.int64)
        opens = np.zeros(n, bool)
        opens[first[:-1]] = True
        starts[opens], starts[~opens] = self.edges[:-1], breaks + 1
        closes = np.zeros(n, bool)
        closes[first[1:] - 1] = True
        ends[closes], ends[~closes] = self.edges[1:], breaks
        return starts, ends, first


def pieces(texts: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cuts a text column into pieces of whole texts; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(edges, edges[i] + limit, "right")) - 1)
        j = min(j, len(texts))
        yield Piece(data[edges[i] : edges[j]], edges[i : j + 1] - edges[i], slice(i, j))
        i = j


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, text bounds not regarded."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _BASE
        out += hashes[k : k + n]
    return mix(out)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every run ``[start, end)`` of consecutive hashes; runs may overlap."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power("up", _BASE, len(hashes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", _INVERSE, len(hashes) + 1)[starts] + (ends - starts).astype(np.uint64))


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Whether a run of ``size`` words starts at each word and stays within its text."""
    n = int(first[-1])
    ok = np.zeros(n + 1, np.int32)
    lengths = np.maximum(np.diff(first) - size + 1, 0)
    np.add.at(ok, first[:-1], (lengths > 0).astype(np.int32))
    np.add.at(ok, first[:-1] + lengths, -(lengths > 0).astype(np.int32))
    return np.cumsum(ok[:-1]) > 0


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct_within(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each owner's values once and in order; ``owner`` must be in order."""
    values = values.copy()
    bounds = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), len(owner)) if len(owner) else np.zeros(1, int)
    for a, b in zip(bounds, bounds[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], values[new]
