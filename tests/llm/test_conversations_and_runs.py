"""Chat formatting, conversation repair and periodic runs; all chats and texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tvaudience.llm import chat_format, conversation_repair, periodic_runs
from tvaudience.llm.conversation_repair import EDITS, join_segments, repair_conversations, segment_table, steps_of

TURNS = "conv_id long, turn int, role string, text string, step string, position string"


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)


# ---------------------------------------------------------------- periodic runs


def slow_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((s, p, n) for (s, n), p in found.items() if n >= least)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 3), min_size=1, max_size=8), st.integers(1, 7), st.sampled_from([1, 12]))
def test_runs_match_a_comparison_of_all_periods(before, passage, times, least):
    words = [*before, *passage * times, *passage[: len(passage) // 2]]
    found = periodic_runs.find_runs(np.array(words, np.int64), least)
    assert [(s, p, n) for s, n, p in found.tolist()] == slow_runs(words, least)


def test_repeats_leave_the_text_and_texts_stay_apart(spark):
    loop = "so it goes on and"
    texts = [None, "", " \n", "one two", f"{loop} {loop}  {loop}\t{loop} end", "la", "la " * 11, "la " * 30_000, f"{loop} {loop}"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, runs string")
    found = sorted(periodic_runs.periodic_runs(docs).collect())
    assert [(r.doc_id, [tuple(run) for run in r.runs], r.rest) for r in found] == [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one two"), (4, [(0, 20, 5)], f"{loop} end"), (4, [(0, 20, 5)], f"{loop} end"),
        (5, [], "la"), (6, [], " ".join(["la"] * 11)), (7, [(0, 30_000, 1)], "la"), (8, [], f"{loop} {loop}"),
    ]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- conversation repair


def cheapest(letters: str) -> tuple[int, str]:
    """The least cost and audit over all ways to edit a few turns."""
    best = 4 * len(letters), "D" * len(letters)

    def walk(i: int, speakers: str, cost: int, audit: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(letters) and re.fullmatch("(s?(ua)+)?", speakers):
            best = min(best, (cost, audit))
        if inserted < 2:
            for who in "ua":
                walk(i, speakers + who, cost + 3, audit + "I", inserted + 1)
        if i == len(letters):
            return
        walk(i + 1, speakers, cost + 4, audit + "D", 0)
        if letters[i] not in "1234":
            more = 3 if letters[i] in "SUAO" else 0
            for who in "ua":
                walk(i + 1, speakers + who, cost + 3 + more, audit + "R", 0)
            if letters[i] not in "oO":
                walk(i + 1, speakers + letters[i].lower(), cost + more, audit + "K", 0)

    walk(0, "", 0, "", 0)
    return best


@settings(max_examples=60, deadline=None)
@given(st.text("suaUAo12", min_size=1, max_size=4), st.integers(0, 4))
def test_repairs_are_the_cheapest_however_a_conversation_is_cut(letters, cut):
    parts = [p for p in (letters[:cut], letters[cut:]) if p]
    states, cost = join_segments(np.concatenate([segment_table(p) for p in parts]))
    steps = [s for i, p in enumerate(parts) for s in steps_of(p, states[i], states[i + 1], i + 1 == len(parts))]
    initial = {name: letter for letter, name in EDITS.items()}
    assert (cost, "".join(initial[s["edit"]] for s in steps)) == cheapest(letters)


def test_repaired_turns_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (2, 9, "user", "no end"), (2, None, None, None),
        (3, None, "assistant", " \n"),
    ]
    found = repair_conversations(turns(spark, rows))
    assert sorted(map(tuple, found.conversations.collect())) == [
        (1, 0, 0, 0, 0, 0, 0), (2, 3, 1, 1, 1, 3, 14), (3, 0, 1, 0, 0, 0, 4),
    ]
    steps = [(r.conv_id, r.edit, r.role, r.text) for r in found.steps.orderBy("conv_id", "step").collect() if r.edit != "delete"]
    assert steps == [
        (1, "keep", "system", "Be kind."), (1, "keep", "user", "Hi."), (1, "keep", "assistant", "Hello."),
        (2, "keep", "user", "Hi."), (2, "rerole", "assistant", "no end"),
    ]
    empty = repair_conversations(turns(spark, rows).limit(0))
    assert empty.conversations.count() == empty.steps.count() == 0


def test_a_long_conversation_is_repaired_over_segments(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(1, 1201)] + [(1, 1300, "user", "last")]
    found = repair_conversations(turns(spark, rows))
    assert found.conversations.first()[1:] == (99, 0, 0, 1, 0, 4)
    edits = [r.edit for r in found.steps.orderBy("step").collect()]
    assert edits == ["keep"] * 1200 + ["delete"]


# ---------------------------------------------------------------- chat formatting

CONTROLS = ["<|turn|>", "<|says|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<|image_1|>", "⁠", "<", "[", "a\n", "$1\\"]


@pytest.fixture(scope="module")
def chats(spark):
    import random

    rng = random.Random(3)
    texts = ["".join(rng.choices(CONTROLS, k=rng.randrange(12))) for _ in range(300)]
    rows = [(i // 4, i % 4, ["user", "assistant", texts[i], None][i % 4], None if i % 7 == 0 else t) for i, t in enumerate(texts)]
    return turns(spark, [*rows, rows[5], (99, None, "assistant", "word " * 50_000)])


def test_formatted_turns_read_back_unchanged(chats):
    formatted = chat_format.format_turns(chats)
    back = [(r.conv_id, r.turn, r.role, r.text) for r in chat_format.read_turns(formatted).collect()]
    order = lambda rows: sorted(rows, key=repr)
    assert order(back) == order((r.conv_id, r.turn, r.role or "", r.text or "") for r in chats.collect())
    for r in formatted.collect():
        marks = re.findall(r"<\|[a-z_]+[0-9]*\|>|</?s>|\[/?INST\]|</?SYS>", r.formatted)
        assert marks == ["<|turn|>", "<|says|>", "<|end|>"]
    learned = [(r.role, r.text, r.learned) for r in chat_format.read_turns(formatted).collect()]
    assert all(part == (text if role == "assistant" and text else None) for role, text, part in learned)
    assert chat_format.format_turns(chats.limit(0)).count() == 0


def test_parts_leave_placeholders_in_order(spark):
    part = lambda kind, **more: {"kind": kind, **more}
    parts = [part("text", text="See "), part("image", ref="a.png", width=28, height=15), part("text", text=" </s> and "),
             part("audio", ref="b.wav", seconds=2.0), part("image"), part("document", ref="c.pdf", pages=3), part(None, text="!")]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts array<struct<{chat_format.PART}>>")
    first, second = chat_format.format_turns(rows).orderBy("turn").collect()
    assert first.formatted == "<|turn|>user<|says|>See <|image_1|> <⁠/s> and <|audio_2|><|image_3|><|document_4|>!<|end|>"
    assert [tuple(a) for a in first.attachments] == [
        ("<|image_1|>", "image", "a.png", 1), ("<|audio_2|>", "audio", "b.wav", 25), ("<|image_3|>", "image", None, 0),
        ("<|document_4|>", "document", "c.pdf", 3072),
    ]
    assert (second.formatted, second.attachments) == ("<|turn|>assistant<|says|><|end|>", [])
