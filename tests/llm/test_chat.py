"""Chat layouts, formatting and reading back. All turns are made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from cogniframe.llm import chat

TURN = "conv_id long, turn int, role string, text string"


def test_records_of_all_layouts_become_the_same_turns(spark):
    message, share = "array<struct<role: string, content: string>>", "array<struct<from: string, value: string>>"
    schema = f"id int, messages {message}, conversations {share}, instruction string, input string, output string, prompt string, response string, completion string, note string"
    rows = [
        (1, [("user", "a\n\nb"), ("assistant", "c")], None, None, None, None, None, None, None, "x"),
        (2, None, [("human", "a\n\nb"), ("gpt", "c")], None, None, None, None, None, None, None),
        (3, None, None, "a", "b", "c", None, None, None, None),
        (4, None, None, None, None, None, "a\n\nb", "c", None, None),
        (5, None, None, None, None, None, "a\n\nb", None, "c", None),
        (6, None, None, "a", None, None, None, "c", None, None),  # fields of two layouts
        (7, [], None, None, None, None, None, None, None, "x"),
        (8, [("user", None), ("assistant", "c")], None, None, None, None, None, None, None, None),
    ]
    got = {}
    for r in chat.canonical_turns(spark.createDataFrame(rows, schema), "id").collect():
        got.setdefault(r.id, []).append((r.turn, r.role, r.text))
    assert all(sorted(got[i]) == [(0, "user", "a\n\nb"), (1, "assistant", "c")] for i in range(1, 6))
    assert got[6] == got[7] == [(None, None, None)]
    assert sorted(got[8]) == [(0, "user", None), (1, "assistant", "c")]


def digests(turns):
    turns = [(role or "", text or "") for role, text in turns]
    learned = "".join(t for role, t in turns if role == "assistant")
    every = "".join(f"{role}\n{t}\n" for role, t in turns)
    return len(turns), sha256(every.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest()


def test_formatted_text_reads_back_as_it_was(spark):
    rng = random.Random(3)
    bits = [*chat.Template().marks, "\\", "\\\\", "<", "[", "s>", "]", "INST]", "é☃", "\n", " ", "a"]
    made = {}
    for conv in range(-5, 60):
        roles = rng.choices(["user", "assistant", "system", "tool", "", None, "[TEXT]"], k=rng.randint(1, 9))
        made[conv] = [(r, rng.choice([None, "", "x" * 100_000, *["".join(rng.choices(bits, k=12)) for _ in range(12)]])) for r in roles]
    rows = [(conv, k, *turn) for conv, turns in made.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    formatted = chat.format_chats(spark.createDataFrame([(*r, "b", 2) for r in rows], TURN + ", segment string, layout int"), "conv_id").cache()
    for r in chat.read_back(formatted, "conv_id").collect():
        assert tuple(r)[1:5] == digests(made[r.conv_id]), r.conv_id
        assert r.formatted_chars > r.loss_chars
    whole = {}
    for r in formatted.orderBy("conv_id", "turn").collect():
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.segment
    assert {c: chat.Template().read(t) for c, t in whole.items()} == {c: [(r or "", t or "") for r, t in turns] for c, turns in made.items()}


def test_repeated_turns_null_positions_and_empty_tables(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "b"), (1, None, None, None), (None, 0, "assistant", "c")]
    got = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(chat.format_chats(spark.createDataFrame(rows, TURN), "conv_id"), "conv_id").collect()}
    assert got == {1: digests([(None, None), ("user", "b"), ("user", "b")]), None: digests([("assistant", "c")])}
    assert chat.read_back(chat.format_chats(spark.createDataFrame([], TURN), "conv_id"), "conv_id").count() == 0


def test_ambiguous_control_strings_are_refused():
    with pytest.raises(ValueError):
        chat.Template(other=("[TURN]", "[TEXT", "[TEXT]"))
    with pytest.raises(ValueError):
        chat.Template(other=("[TURN]", "[a[]", "[/TURN]"))
