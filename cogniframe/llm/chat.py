"""Chat formatting: records of many layouts become canonical turns, and turns become marked training text.

A record shows its layout by the nested fields it fills. The paths of these fields are
hashed, and the hash selects a declared mapping that says where roles and texts lie, so
prompts with answers, instructions and lists of messages may stand in one table.

Each turn becomes a segment of text between control strings. Control strings inside a
text are broken up by a backslash and restored when the text is read back. A conversation
is its segments in order; it is never gathered into one row, so it may have any length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import md5, sha256
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``fields`` are the paths that such a record always fills and ``optional`` those it may
    fill; ``list[].field`` is a field of any element of a list. ``turns`` pairs each role
    with the paths whose texts make up the turn. For lists there is one pair, of the path
    of the role and the path of the text; for rows of single turns, ``turn`` is the position.
    """

    name: str
    fields: tuple[str, ...]
    optional: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...]

    def shapes(self) -> list[str]:
        """Fingerprints of all records of this layout."""
        return [fingerprint((*self.fields, *more)) for n in range(len(self.optional) + 1) for more in combinations(self.optional, n)]


LAYOUTS = (
    Layout("turn", (), ("turn", "role", "text"), (("role", ("text",)),)),
    Layout("messages", ("messages[].role",), ("messages[].content",), (("messages[].role", ("messages[].content",)),)),
    Layout("dialogue", ("conversations[].from",), ("conversations[].value",), (("conversations[].from", ("conversations[].value",)),)),
    Layout("instruction", ("instruction",), ("system", "input", "output"), (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("prompt", ("prompt",), ("system", "response"), (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("completion", ("prompt", "completion"), ("system",), (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
)

#: Other names of the three common roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: tuple[str, ...]) -> str:
    """Hash of a set of nested field paths."""
    return md5("\n".join(sorted(paths)).encode()).hexdigest()


def _has(schema: T.StructType, path: str) -> bool:
    """Whether a table can hold ``path``: a text, or the number of a turn."""
    top, _, field = path.partition("[].")
    kind = schema[top].dataType if top in schema.names else None
    if field:
        inner = kind.elementType if isinstance(kind, T.ArrayType) else None
        kind = inner[field].dataType if isinstance(inner, T.StructType) and field in inner.names else None
    return isinstance(kind, T.IntegralType if path == "turn" else T.StringType)


def _filled(path: str) -> Column:
    top, _, field = path.partition("[].")
    return F.exists(top, lambda x: x[field].isNotNull()) if field else F.col(path).isNotNull()


def _turns(layout: Layout, held: set[str]) -> Column:
    """The turns of a record as an array of position, role and text."""
    turn = lambda at, role, text: F.struct(F.lit(at).cast("long").alias("turn") if isinstance(at, int) else at.cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    if layout.name == "turn":
        return F.array(turn(F.col("turn"), F.col("role"), F.col("text")))
    role, texts = layout.turns[0]
    if "[]." in role:
        (top, _, who), what = role.partition("[]."), texts[0].partition("[].")[2]
        text = lambda x: x[what] if texts[0] in held else F.lit(None).cast("string")
        return F.transform(top, lambda x, i: turn(i, x[who], text(x)))
    found = []
    for role, texts in layout.turns:
        texts = [F.col(t) for t in texts if t in held]
        if texts:
            text = F.when(F.coalesce(*texts).isNotNull(), F.concat_ws("\n\n", *texts))
            found.append(turn(len(found), F.lit(role), text))
    return F.filter(F.array(*found), lambda x: x["text"].isNotNull())


def canonical_turns(records: DataFrame, key: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(``key``, layout, turn, role, text) for every turn of every record.

    The fields that a record fills select its layout; the first declared one counts if
    several fit. Fields that no layout of the table knows don't matter. A record that
    fits no layout, such as one that fills fields of two, gives one row whose layout,
    turn, role and text are null, for the caller to set aside. In a table of single turns
    any of turn, role and text may be null. An empty list of messages has no filled field.
    Repeated records and turns are kept.
    """
    usable = [x for x in layouts if all(_has(records.schema, p) for p in (x.fields or x.optional))]
    held = {p for x in usable for p in (*x.fields, *x.optional) if _has(records.schema, p)}
    shape = F.md5(F.concat_ws("\n", *[F.when(_filled(p), F.lit(p)) for p in sorted(held)]).cast("binary"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<turn: bigint, role: string, text: string>>")
    for layout in reversed(usable):
        name = F.when(F.col("_shape").isin(layout.shapes()), layout.name).otherwise(name)
        turns = F.when(F.col("_layout") == layout.name, _turns(layout, held)).otherwise(turns)
    known = records.withColumn("_shape", shape).withColumn("_layout", name)
    rows = known.select(F.col(key), F.col("_layout").alias("layout"), F.explode_outer(turns).alias("_turn")).select(key, "layout", "_turn.*")
    role = rows["role"]
    for other, common in ROLE_NAMES.items():
        role = F.when(rows["role"] == other, common).otherwise(role)
    return rows.withColumn("role", role)


@dataclass(frozen=True)
class Template:
    """Control strings around the turns of each role, and the roles a model learns to write.

    Turns of further roles stand in ``other``: before the role, between role and text, at the end.
    """

    frames: tuple[tuple[str, str, str], ...] = (("system", "[SYS]", "[/SYS]"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>"))
    other: tuple[str, str, str] = ("[TURN]", "[TEXT]", "[/TURN]")
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = self.marks
        opening = {m[0] for m in marks}
        if any(c in opening or c == "\\" for m in marks for c in m[1:]) or any(a != b and a.startswith(b) for a in marks for b in marks):
            raise ValueError("a control string must not hold a backslash, begin another one, or repeat the character that one begins with")

    @property
    def marks(self) -> list[str]:
        return [m for _, *frame in self.frames for m in frame] + list(self.other)

    def _rest(self) -> tuple[str, str]:
        first = "".join(sorted({re.escape(m[0]) for m in self.marks}))
        return f"([{first}])", "(?:" + "|".join(re.escape(m[1:]) for m in self.marks) + ")"

    def escaped(self, text: Column) -> Column:
        """Puts a backslash after the first character of every control string, and one more where there are some."""
        first, rest = self._rest()
        return F.regexp_replace(text, rf"{first}(\\*{rest})", r"$1\\$2")

    def restored(self, text: str) -> str:
        first, rest = self._rest()
        return re.sub(rf"{first}\\(\\*{rest})", r"\1\2", text)

    def read(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of every turn in a formatted text."""
        turns, at = [], 0
        starts = {start: (role, end) for role, start, end in self.frames}
        mark = re.compile("|".join(map(re.escape, self.marks)))
        while at < len(text):
            start = mark.match(text, at)
            if not start:
                raise ValueError("text outside of a turn")
            role, end = starts.get(start[0], (None, self.other[2]))
            at = start.end()
            if role is None:
                role, at = self.restored(text[at : (middle := text.index(self.other[1], at))]), middle + len(self.other[1])
            close = mark.search(text, at)
            if not close or close[0] != end:
                raise ValueError("a turn is not closed")
            turns.append((role, self.restored(text[at : close.start()])))
            at = close.end()
        return turns


def format_turns(turns: DataFrame, key: str, template: Template = Template()) -> DataFrame:
    """(``key``, turn, role, segment, loss_start, loss_end) of every turn.

    The segments of a conversation, ordered by turn, role and segment, make up its training text. ``loss_start`` and ``loss_end`` bound the code points of the segment that
    a model learns to write; they are null for the turns of other speakers. Null texts and
    roles count as empty ones.
    """
    role, text = F.coalesce("role", F.lit("")), template.escaped(F.coalesce("text", F.lit("")))
    before, between, after = template.other
    head = F.concat(F.lit(before), template.escaped(role), F.lit(between))
    segment, start = F.concat(head, text, F.lit(after)), F.length(head)
    end = F.lit(len(after))
    for name, opening, closing in template.frames:
        segment = F.when(role == name, F.concat(F.lit(opening), text, F.lit(closing))).otherwise(segment)
        start = F.when(role == name, len(opening)).otherwise(start)
        end = F.when(role == name, len(closing)).otherwise(end)
    learned = role.isin(*template.learned)
    done = turns.select(key, "turn", role.alias("role"), segment.alias("segment"), F.when(learned, start).cast("long").alias("loss_start"), F.when(learned, end).alias("_end"))
    return done.select(key, "turn", "role", "segment", "loss_start", (F.length("segment") - F.col("_end")).cast("long").alias("loss_end"))


def read_back(formatted: DataFrame, key: str, template: Template = Template()) -> DataFrame:
    """(``key``, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars) of every conversation.

    Everything is parsed out of the segments. ``turns_sha256`` covers role, line feed, text
    and line feed of every turn, ``loss_sha256`` all learned text without anything between.
    Segments pass in order and only running digests are kept, whatever a conversation's length.
    """
    ordered = formatted.repartition(key).sortWithinPartitions(key, "turn", "role", "segment")
    kind = formatted.schema[key].dataType.simpleString()

    def run(batches):
        names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds: list = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        now, state = None, None
        ended = lambda: (now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for batch in batches:
            kinds[0] = batch[key].type
            done = []
            for conversation, segment, start, end in zip(*(batch[c].to_pylist() for c in (key, "segment", "loss_start", "loss_end"))):
                if state is None or conversation != now:
                    if state is not None:
                        done.append(ended())
                    now, state = conversation, [0, sha256(), 0, sha256(), 0]
                for role, text in template.read(segment):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    learned = template.restored(segment[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(segment)
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)
        if state is not None:
            yield pa.record_batch([pa.array([x], t) for x, t in zip(ended(), kinds)], names=names)

    return ordered.mapInArrow(run, f"{key} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_chats(records: DataFrame, key: str, template: Template = Template()) -> DataFrame:
    """Training text of all records that have a known layout, as ``format_turns`` gives it."""
    return format_turns(canonical_turns(records, key).where("layout is not null"), key, template)
