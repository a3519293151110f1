"""What a text looks like, counted per document and per line with numpy."""

from __future__ import annotations

import numpy as np

from cogniframe.llm.words import SPACE, Piece, mix, span_hashes, sums, window_hashes, window_starts

REPEAT_WINDOW = 5


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[list(characters.encode())] = 1
    return table


_CODES = np.arange(256)
#: One column of 0/1 per class of byte; a multi-byte character counts at its first byte.
CLASSES = {
    "chars": (((_CODES & 0xC0) != 0x80) & ~SPACE).astype(np.int8),
    "letters": ((_CODES >= 0xC3) | _bytes("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ").astype(bool)).astype(np.int8),
    "capitals": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _bytes("0123456789"),
    "symbols": _bytes("#*$%&|<>"),
    "stops": _bytes(".?,;:"),
    "marks": _bytes("!=_~^{}[]()/\\+@\"'`-"),
}


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs earlier in the array."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


class Shape:
    """Counts of a piece of texts; ``doc`` and ``line`` map a name to an array over texts or lines."""

    def __init__(self, piece: Piece):
        hashes, owner, first = piece.word_hashes(), piece.owner(), piece.first
        own = mix(np.arange(len(piece), dtype=np.uint64) + np.uint64(1))
        n = len(hashes)
        windows = np.flatnonzero(window_starts(first, REPEAT_WINDOW)) if n else np.empty(0, np.int64)
        inside = np.zeros(n + 1, np.int32)
        if len(windows):
            keys = window_hashes(hashes, REPEAT_WINDOW)[windows] ^ own[owner[windows]]
            found = windows[repeated(keys)]
            np.add.at(inside, found, 1)
            np.add.at(inside, found + REPEAT_WINDOW, -1)
        repeat = np.cumsum(inside[:-1]) > 0
        echo = np.zeros(n, bool)
        echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        novel = ~seen_before(hashes ^ own[owner]) if n else echo

        starts, ends, first_line = piece.lines()
        self.first_line = first_line
        line_words = np.append(np.searchsorted(piece.starts, starts), n)
        words = np.diff(line_words)
        line_owner = np.repeat(np.arange(len(piece)), np.diff(first_line))
        spans = span_hashes(piece.data, starts, ends)
        copied = seen_before(spans ^ own[line_owner]) & (words > 0)

        bounds = np.append(starts, piece.edges[-1])
        self.line = {"words": words, "copied": copied.astype(np.int64)}
        self.doc = {"words": piece.n_words, "copied": sums(copied.astype(np.int8), first_line), "lines": sums((words > 0).astype(np.int8), first_line)}
        for name, table in CLASSES.items():
            counts = table[piece.data]
            total = np.zeros(len(counts) + 1, np.int64)
            np.cumsum(counts, out=total[1:])
            self.line[name] = total[bounds[1:]] - total[bounds[:-1]]
            self.doc[name] = total[piece.edges[1:]] - total[piece.edges[:-1]]
        for name, flags in (("repeat", repeat), ("echo", echo), ("novel", novel)):
            self.line[name] = sums(flags.astype(np.int8), line_words)
            self.doc[name] = sums(flags.astype(np.int8), first)


def _share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a / np.maximum(b, 1)


#: Features of a line or a text, in order; all of them are shares or logarithms.
FEATURES = ("length", "word_length", "letters", "capitals", "digits", "symbols", "stops", "marks", "repeat", "echo", "novel", "copied")


def features(counts: dict[str, np.ndarray], units: np.ndarray | None = None) -> np.ndarray:
    """Feature matrix of lines or texts; ``units`` is what ``copied`` is a share of."""
    words, chars = counts["words"], counts["chars"]
    return np.column_stack([
        np.log1p(words), _share(chars, words) / 10, _share(counts["letters"], chars), _share(counts["capitals"], counts["letters"]),
        _share(counts["digits"], chars), _share(counts["symbols"], chars), _share(counts["stops"], words), _share(counts["marks"], words),
        _share(counts["repeat"], words), _share(counts["echo"], words), _share(counts["novel"], words),
        _share(counts["copied"], np.ones_like(words) if units is None else units),
    ]).astype(np.float64)
