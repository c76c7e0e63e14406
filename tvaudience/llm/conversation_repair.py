"""Cheapest repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A repaired conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant, or no turn at all.  Turns can be
kept, given to the speaker that is due, deleted, or inserted without text.

The search is Knuth's lightest derivation.  An item says that the first ``i`` turns
can be repaired to end in some state; a rule combines an item with one edit into
the next item.  Items wait in an agenda and leave it by (cost, audit), where the
audit is the initials of the edits so far.  No rule makes either smaller, so an item
is final when it leaves.

A conversation of any length is cut into segments of at most ``SEGMENT`` turns.
Segments are searched in parallel from every state, and a conversation then only
joins their tables, so no task holds its turns together.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvaudience.session import materialize

SEGMENT = 256
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, ASKED, ANSWERED = range(4)
#: What a user or assistant turn leads to, and the speaker that is due in each state.
NEXT = {START: ASKED, SYSTEM: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
DUE = {START: "user", SYSTEM: "user", ASKED: "assistant", ANSWERED: "user"}
#: Turns to add at the end of a conversation.
MISSING = {START: 0, SYSTEM: 2, ASKED: 1, ANSWERED: 0}
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}

#: One letter for each turn: the speaker's initial (o: any other), as it is, cut off, or to be deleted.
WHOLE, TRUNCATED, UNWANTED = "suao", "SUAO", "1234"


def _kept(state: int, speaker: str) -> int | None:
    """The state after a turn that keeps its speaker, if it may stand there."""
    if speaker == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if speaker == DUE[state][0] else None


@lru_cache(100_000)
def lightest_repairs(turns: str, entry: int) -> dict[int, tuple[int, str]]:
    """Cost and audit of the cheapest edits of ``turns`` from ``entry`` to each state; equal costs go to the least audit.

    The last edit is one of a turn: what is missing behind it is inserted by what follows.
    """
    agenda, final = [(0, "", 0, entry)], {}
    while agenda:
        cost, audit, i, state = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final[i, state] = cost, audit
        if i == len(turns):
            continue
        letter = turns[i]
        rules = [("I", INSERT, i, NEXT[state]), ("D", DELETE, i + 1, state)]
        if letter not in UNWANTED:
            more = CUT_OFF if letter in TRUNCATED else 0
            rules.append(("R", REROLE + more, i + 1, NEXT[state]))
            if (after := _kept(state, letter.lower())) is not None:
                rules.append(("K", more, i + 1, after))
        for edit, price, *item in rules:
            if tuple(item) not in final:
                heapq.heappush(agenda, (cost + price, audit + edit, *item))
    return {state: final[len(turns), state] for state in range(4) if (len(turns), state) in final}


def segment_table(turns: str) -> list[int]:
    """For every two states, the cost from one to the other and the place of its audit among those from the same state; -1: no way."""
    table = []
    for entry in range(4):
        found = lightest_repairs(turns, entry)
        order = sorted(found, key=lambda state: found[state][1])
        for state in range(4):
            table += [found[state][0], order.index(state)] if state in found else [-1, -1]
    return table


def join_segments(tables: np.ndarray) -> tuple[list[int], int]:
    """The states before, between and after the segments of a conversation on its cheapest repair, and what that costs.

    Audits of two states always differ before their ends, so later edits never change
    their order, and their places can stand for them.
    """
    best, came_from = {START: (0, 0)}, []
    for table in np.asarray(tables).reshape(-1, 4, 4, 2).tolist():
        ways = {}
        for state in range(4):
            found = [
                (cost + table[entry][state][0], place, table[entry][state][1], entry)
                for entry, (cost, place) in best.items() if table[entry][state][0] >= 0
            ]
            if found:
                ways[state] = min(found)
        order = sorted(ways, key=lambda state: ways[state][1:3])
        best = {state: (way[0], order.index(state)) for state, way in ways.items()}
        came_from.append({state: way[3] for state, way in ways.items()})
    cost, _, state = min((cost + INSERT * MISSING[state], place, state) for state, (cost, place) in best.items())
    states = [state]
    for back in reversed(came_from):
        states.append(back[states[-1]])
    return states[::-1], cost


def steps_of(turns: str, entry: int, end: int, last: bool) -> list[dict]:
    """The edits of a segment in order: the turn that each one concerns (none for inserted ones), its name and the new speaker."""
    audit = lightest_repairs(turns, entry)[end][1] + "I" * (MISSING[end] if last else 0)
    state, i, steps = entry, 0, []
    for letter in audit:
        steps.append({"turn": None if letter == "I" else i, "edit": EDITS[letter], "role": DUE[state] if letter in "RI" else None})
        if letter == "K":
            state = _kept(state, turns[i].lower())
        elif letter != "D":
            state = NEXT[state]
        i += letter != "I"
    return steps


class Repair(NamedTuple):
    """``conversations``: one row each, with faults and cost.  ``steps``: the edits, with the turns they lead to."""

    conversations: DataFrame
    steps: DataFrame


def _turns_in_order(turns: DataFrame, id_col: str) -> DataFrame:
    """Turns with their ``position``, which rises within each conversation, stored so that it stays."""
    rows = turns.select(F.col(id_col).alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv", "turn", "role", F.xxhash64("text")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(turns.sparkSession, placed.withColumn("position", F.monotonically_increasing_id()), "conversation_turns")


def _segments(placed: DataFrame) -> DataFrame:
    """Segments of conversations: their turns as letters, their faults and their table of repairs."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    same = placed.where(~blank).groupBy("conv", "role", F.sha2("text", 256).alias("hash"))
    firsts = same.agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    rows = placed.select("conv", "position", F.substring("role", 1, 1).alias("initial"), blank.alias("blank"), cut.alias("cut"))
    rows = rows.join(firsts, "position", "left").withColumn("repeated", F.col("first").isNull() & ~F.col("blank"))
    rows = rows.withColumn("cut", F.col("cut") & ~F.col("blank") & ~F.col("repeated"))
    speaker = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("blank") | F.col("repeated"), F.translate(speaker, WHOLE, UNWANTED))
    letter = letter.when(F.col("cut"), F.upper(speaker)).otherwise(speaker)
    found = rows.groupBy("conv", F.expr(f"position div {SEGMENT}").alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("position", letter.alias("letter")))).alias("turns"),
        *(F.count_if(c).alias(c) for c in ("blank", "repeated", "cut")),
    )
    table = F.pandas_udf(lambda turns: turns.map(segment_table), "array<int>")
    found = found.withColumn("start", F.col("turns")[0].position).withColumn("turns", F.array_join("turns.letter", ""))
    return found.withColumn("table", table("turns"))


def _joined(tables: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([join_segments(t) for t in tables], columns=["states", "cost"])


def _stepped(turns: pd.Series, entry: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([steps_of(*row) for row in zip(turns, entry, end, last, strict=True)], dtype=object)


def _wrong_neighbours(segments: DataFrame) -> DataFrame:
    """Per conversation, how many times the next speaker is not the one due after the one before."""
    speakers = F.translate(F.lower("turns"), UNWANTED, WHOLE)
    inside = F.length("s") - 1 - sum(F.regexp_count("s", F.lit(f"{a}(?={b})")) for a, b in ("su", "ua", "au"))
    rows = segments.select("conv", "segment", speakers.alias("s")).select(
        "conv", "segment", inside.alias("wrong"), F.left("s", F.lit(1)).alias("a"), F.right("s", F.lit(1)).alias("z")
    )
    ends = rows.groupBy("conv").agg(F.sum("wrong").alias("wrong"), F.array_sort(F.collect_list(F.struct("segment", "a", "z"))).alias("ends"))
    pairs = F.expr("transform(slice(ends, 2, size(ends)), (e, i) -> concat(ends[i].z, e.a))")
    between = F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au")))
    return ends.select("conv", (F.col("wrong") + between).alias("illegal"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> Repair:
    """Faults of each conversation, and the edits that repair it at the least cost.

    ``turns`` has ``turn``, ``role`` and ``text`` beside the id; other columns are not
    read.  Turns are taken by ``turn``, nulls first, then by role and text hash.  The first fault of
    a turn counts: ``blank`` (no text but white space; a null counts as none),
    ``duplicate`` (speaker and text came before) or ``truncated`` (no ``.``, ``!``
    or ``?`` at its end).  The first two are always deleted.

    ``conversations``: the id, ``gaps`` in the turn numbers, the number of turns
    with each fault, ``illegal`` neighbours (speakers out of turn) and ``cost``.
    ``steps``: the id, ``step`` (rising within a conversation), ``edit`` (keep, rerole,
    delete or insert), and the ``role`` and ``text`` of the turn; deleted turns are listed.
    An empty table gives empty tables.  Equal costs go to the edits whose initials come first.
    """
    spark = turns.sparkSession
    placed = _turns_in_order(turns, id_col)
    segments = materialize(spark, _segments(placed), "conversation_segments")
    of = segments.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("segment", "table"))).alias("all"),
        *(F.sum(c).alias(c) for c in ("blank", "repeated", "cut")),
    )
    join = F.pandas_udf(_joined, "states array<int>, cost long")
    chosen = of.withColumn("path", join(F.flatten("all.table"))).select("*", "path.*")
    chosen = materialize(spark, chosen.withColumn("all", F.col("all.segment")).drop("path"), "conversation_repairs")

    numbers = placed.groupBy("conv").agg(F.max("turn").alias("high"), F.min("turn").alias("low"), F.countDistinct("turn").alias("n"))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("n"), F.lit(0)).cast("long")
    conversations = chosen.join(numbers, "conv").join(_wrong_neighbours(segments), "conv").select(
        F.col("conv").alias(id_col), gaps.alias("gaps"), "blank", F.col("repeated").alias("duplicate"),
        F.col("cut").alias("truncated"), F.col("illegal").cast("long"), "cost",
    )

    between = F.expr("transform(all, (s, i) -> struct(s as segment, states[i] as entry, states[i + 1] as end, i + 1 = size(all) as last))")
    step = F.pandas_udf(_stepped, "array<struct<turn:int,edit:string,role:string>>")
    steps = chosen.select("conv", F.inline(between)).join(segments.select("conv", "segment", "start", "turns"), ["conv", "segment"])
    steps = steps.select("conv", "segment", "start", F.posexplode(step("turns", "entry", "end", "last")))
    steps = steps.select(
        "conv", (F.col("segment") * (4 * SEGMENT) + F.col("pos")).alias("step"), "col.edit", F.col("col.role").alias("new_role"),
        (F.col("start") + F.col("col.turn")).alias("position"),
    )
    steps = steps.join(placed.select("position", "role", "text"), "position", "left").select(
        F.col("conv").alias(id_col), "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repair(conversations, steps)
