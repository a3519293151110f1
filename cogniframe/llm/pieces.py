"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search walks over a text and keeps, for each of the last few positions, the
best way to end a piece there, with a pointer back to where that piece starts.
Once all kept pointers lead back through one boundary, everything before it is
final and its ids are given out, so memory is bounded by the longest piece and not
by the text.

Two kinds of model decide what is best. A unigram model adds up piece scores. A
byte-pair model allows two neighbours only if merging their joint text gives just
these two pieces; one path then remains, the one that merging the whole text gives.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MEMO_ENTRIES, MEMO_CHARS, PAIR_ENTRIES = 600_000, 48, 600_000
UNKNOWN_PENALTY = 10.0
FLUSH = 64


class _Memo(dict):
    """Ids of short segments, computed on first use; emptied when full."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, segment: str) -> bytes:
        ids = array("i", self.encode(segment)).tobytes()
        if len(segment) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[segment] = ids
        return ids


class Tokenizer:
    """Encodes and decodes with the pieces of one model.

    ``entries`` are (piece, score, type) in id order, with the types of the model
    format: 1 normal, 2 unknown, 3 control, 4 user-defined, 5 unused, 6 byte.
    """

    def __init__(self, entries: list[tuple[str, float, int]], merges: bool):
        self.entries, self.merges = entries, merges
        self.ids = {p: i for i, (p, _, kind) in enumerate(entries) if kind in (1, 4)}
        self.scores = {p: entries[i][1] for p, i in self.ids.items()}
        self.byte_ids = [i for i, (_, _, kind) in enumerate(entries) if kind == 6]
        self.unknown = next((i for i, (_, _, kind) in enumerate(entries) if kind == 2), 0)
        self.text = [p.replace(SPACE, " ").encode() if kind in (1, 4) else b"" for p, _, kind in entries]
        for value, i in enumerate(self.byte_ids):
            self.text[i] = bytes([value])
        self.longest = max(map(len, self.ids), default=1)
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Where no piece can reach across, the search would meet anyway: cut there, so that words can be remembered.
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            cut = f"{SPACE}|[^{SPACE}]+"
        elif any("\n" in p for p in self.ids):
            cut = f"{SPACE}| +[^ {SPACE}]*|[^ {SPACE}]+"
        else:
            cut = f"{SPACE}|\n| +[^ \n{SPACE}]*|[^ \n{SPACE}]+"
        self.segments = re.compile(cut)
        self.memo, self.allowed = _Memo(self.search), {}

    def __reduce__(self):
        return Tokenizer, (self.entries, self.merges)

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        """Reads a ``.model`` file whose normaliser leaves the text as it is."""
        from sentencepiece import sentencepiece_model_pb2 as schema

        model = schema.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model changes texts before encoding, so decoding could not restore them")
        return cls([(p.piece, p.score, p.type) for p in model.pieces], model.trainer_spec.model_type == schema.TrainerSpec.BPE)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the empty text has none."""
        if not text:
            return np.empty(0, np.int32)
        return np.frombuffer(b"".join(map(self.memo.__getitem__, self.segments.findall(" " + text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` gave ``ids`` for."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]

    def search(self, segment: str) -> Iterator[int]:
        """Yields the ids of a segment as soon as they are final."""
        if segment == SPACE:  # a literal mark would decode to a space
            yield from self._id_of(SPACE, literal=True)
            return
        text = segment.replace(" ", SPACE)
        if self.merges and len(text) <= MEMO_CHARS:
            yield from self._short(text)
            return
        # Positions count from ``offset``: where the piece that ends there starts, and the path's score. ``left`` is the last piece given out.
        offset, left, back, score, patience = 0, None, [0], [0.0], self.longest + FLUSH
        for end in range(1, len(text) + 1):
            start, best = self._last_piece(text, offset, end, left, back, score)
            back.append(start)
            score.append(best)
            if len(back) > patience:
                meet = self._meeting(back)
                patience += FLUSH
                if meet:
                    yield from self._ids(text, offset, back, meet)
                    left = text[offset + back[meet] : offset + meet]
                    offset += meet
                    back = [0, *(b - meet for b in back[meet + 1 :])]
                    score = [s - score[meet] for s in score[meet:]]
                    patience = max(len(back), self.longest) + FLUSH
        yield from self._ids(text, offset, back, len(back) - 1)

    def _short(self, text: str) -> list[int]:
        """The search of a byte-pair model over a text that fits into the window as a whole."""
        find, allowed, longest = self.ids.get, self.allowed, self.longest
        last, back = [-1], [0]
        for end in range(1, len(text) + 1):
            for at in range(end - 1, end - longest - 1 if end > longest else -1, -1):  # only one piece fits, mostly a short one
                i = find(text[at:end])
                if i is None:
                    if end - at > 1:
                        continue
                    i = -1
                before = last[at]
                if before < 0 or i < 0:
                    break
                fits = allowed.get(before << 32 | i)
                if fits is None:
                    fits = self._neighbours(text[back[at] : at], text[at:end])
                if fits:
                    break
            last.append(i)
            back.append(at)
        out, end = [], len(text)
        while end:
            if last[end] < 0:
                out += reversed(self._id_of(text[end - 1]))
            else:
                out.append(last[end])
            end = back[end]
        return out[::-1]

    def _last_piece(self, text: str, offset: int, end: int, left: str | None, back: list[int], score: list[float]) -> tuple[int, float]:
        """Start and path score of the best piece that ends at ``end``; -1 if there is none. Ties go to the longer piece."""
        start, best = -1, float("-inf")
        for at in range(max(0, end - offset - self.longest), end - offset):
            piece = text[offset + at : end]
            worth = self.scores.get(piece)
            if back[at] < 0 or worth is None and len(piece) > 1:
                continue
            if self.merges:
                before = text[offset + back[at] : offset + at] if at else left
                if before is None or self._neighbours(before, piece):
                    return at, 0.0
            else:
                worth = score[at] + (self.unknown_score if worth is None else worth)
                if worth > best:
                    start, best = at, worth
        return start, best

    def _meeting(self, back: list[int]) -> int:
        """The last boundary that all paths still in reach pass through."""
        live = {at for at in range(len(back) - self.longest, len(back)) if back[at] >= 0}
        while len(live) > 1:
            at = max(live)
            live.remove(at)
            live.add(max(back[at], 0))
        return live.pop()

    def _ids(self, text: str, offset: int, back: list[int], end: int) -> list[int]:
        out: list[list[int]] = []
        while end > 0:
            out.append(self._id_of(text[offset + back[end] : offset + end]))
            end = back[end]
        return [i for ids in reversed(out) for i in ids]

    def _id_of(self, piece: str, literal: bool = False) -> list[int]:
        i = None if literal else self.ids.get(piece)
        if i is not None:
            return [i]
        data = piece.encode() if literal else piece.replace(SPACE, " ").encode()
        return [self.byte_ids[b] for b in data] if len(self.byte_ids) == 256 else [self.unknown]

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether merging the joint text gives these two pieces; a character without a piece joins nothing."""
        if left not in self.ids or right not in self.ids:
            return True
        key = self.ids[left] << 32 | self.ids[right]
        known = self.allowed.get(key)
        if known is None:
            if len(self.allowed) >= PAIR_ENTRIES:
                self.allowed.clear()
            known = self.allowed[key] = self._merged(left + right) == [left, right]
        return known

    def _merged(self, text: str) -> list[str]:
        """Joins neighbours whose joint text is a piece, the best-scored first, then the leftmost."""
        parts = list(text)
        while options := [(-self.scores[both], k) for k in range(len(parts) - 1) if (both := parts[k] + parts[k + 1]) in self.scores]:
            k = min(options)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """All columns of ``docs`` with ``n_tokens``, ``ids`` and ``restored``.

    ``restored`` says whether decoding the ids gives the text again. A null text has
    null ids, the empty text an empty list; both count 0 tokens. Columns of these
    three names are replaced.
    """
    added = {"n_tokens", "ids", "restored"}
    keep = [c for c in docs.columns if c.lower() not in added]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        for batch in batches:
            whole, a = batch["text"], 0
            while a < len(whole):  # small outputs, however long the texts are
                ids, ends, same, b = [], [0], [], a
                while b < len(whole) and ends[-1] < 1 << 20:
                    text = whole[b].as_py()
                    ids.append(shared.value.encode(text or ""))
                    ends.append(ends[-1] + len(ids[-1]))
                    same.append(shared.value.decode(ids[-1]) == (text or ""))
                    b += 1
                missing = np.append(whole.slice(a, b - a).is_null().to_numpy(zero_copy_only=False), False)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=missing), np.concatenate(ids))
                arrays = [*(batch[c].slice(a, b - a) for c in keep), pa.array(np.diff(ends), pa.int64()), lists, pa.array(same)]
                yield pa.record_batch(arrays, names=[*keep, "n_tokens", "ids", "restored"])
                a = b

    docs = docs.select(*(F.col(f"`{c}`") for c in keep))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), "n_tokens long", "ids array<int>", "restored boolean"])
    return docs.mapInArrow(run, schema)
