"""Repair damaged conversations by the cheapest edits.

A sound conversation may open with a system turn, after which user and
assistant take turns, the assistant last.  Edits are, by their initials: Delete
a turn, Insert one without text, Keep one, Rerole one to user or assistant.

The search is depth-first branch and bound.  It works on one letter for a turn,
so a conversation's texts never come together.  An explicit stack holds edited
beginnings; one is dropped if its cost and the least cost of the turns to come
exceed the best solution found so far, or if an earlier one led to the same
turn and role by a cheaper or, at the same cost, alphabetically smaller way.
What is left when the stack is empty is the optimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.ranks import ranked

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What came last: nothing, a system, user or assistant turn; and what each next role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# The role that an inserted or reroled turn must have: system turns aren't made.
_TURN = {state: USER if "u" in roles else ASSISTANT for state, roles in _NEXT.items()}

# Long conversations are searched in stretches; no way to end one is over so much better than another.
STRETCH = 16
_SLACK = 2 * INSERT + DELETE

# Letters for turns: s, u, a or - for the role (S, U, A or _ if the turn is truncated), and x for one that must go.
_MUST_GO = "x"


def _stretch(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """Cheapest cost and edits from ``start`` to each role that may come last."""
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == _MUST_GO else TRUNCATED if turn.isupper() or turn == "_" else 0))
    least.reverse()
    found: dict[int, tuple[int, str]] = {}
    seen: dict[tuple[int, int], tuple[int, str]] = {}
    limit = None
    stack = [(0, "", 0, start)]
    while stack:
        cost, edits, at, state = stack.pop()
        if limit is not None and cost + least[at] > limit:
            continue
        if seen.get((at, state), (cost + 1, "")) <= (cost, edits):
            continue
        seen[at, state] = (cost, edits)
        if at == len(turns):
            found[state] = (cost, edits)
            limit = min(c for c, _ in found.values()) + _SLACK
        stack.append((cost + INSERT, edits + "I", at, _TURN[state]))
        if at < len(turns):
            turn = turns[at]
            stack.append((cost + DELETE, edits + "D", at + 1, state))
            if turn != _MUST_GO:
                extra = least[at] - least[at + 1]
                stack.append((cost + REROLE + extra, edits + "R", at + 1, _TURN[state]))
                if turn.lower() in _NEXT[state]:  # on top, so the first dive keeps what it can
                    stack.append((cost + extra, edits + "K", at + 1, _NEXT[state][turn.lower()]))
    return found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost, and the alphabetically first edits at that cost, for a conversation given by its turns' letters."""
    ways = {START: (0, "")}
    for a in range(0, len(turns), STRETCH):
        ends: dict[int, tuple[int, str]] = {}
        for state, (cost, edits) in ways.items():
            for end, (more, own) in _stretch(turns[a : a + STRETCH], state).items():
                way = (cost + more, edits + own)
                ends[end] = min(ends.get(end, way), way)
        ways = ends
    return min(way for state, way in ways.items() if state in (START, ASSISTANT))


def _lines(turns: str, edits: str) -> list[dict]:
    """For each turn of the repaired conversation its place ``at`` in the damaged one and its new ``role``, null if unchanged."""
    at, state, lines = 0, START, []
    for edit in edits:
        if edit == "K":
            state = _NEXT[state][turns[at].lower()]
            lines.append({"at": at, "role": None})
        elif edit != "D":
            state = _TURN[state]
            lines.append({"at": at if edit == "R" else None, "role": _ROLES[state]})
        at += edit != "I"
    return lines


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn of the repaired ones."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> Repair:
    """Find the faults of conversations and repair them at the least cost.

    Turns are taken in the order of ``turn_col``, null first, then of role and
    text.  A null role or text counts as one space, a null id as an id.  Each
    turn's first fault counts: ``blank``, ``duplicate`` (its role and text came
    before) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``); the first
    two must be deleted, and a truncated turn that stays costs extra.

    ``report``: id, ``gaps`` in the turn numbers, the number of turns with each
    fault, ``illegal`` neighbours, ``cost`` and ``edits``.  ``turns``: id,
    ``position``, ``role`` and ``text``.
    """
    given = rows.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    )
    content = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    repeats = ranked(given.withColumn("_content", content), ["id", "_content"], ["turn"])
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("rank") > 0, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    marked = repeats.select("id", "turn", "role", "text", (F.col("rank") > 0).alias("_again"), fault.alias("fault"))
    placed = ranked(marked, ["id"], ["turn", "role", "text", "_again"]).checkpoint()
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    must_go = F.col("fault").isin("blank", "duplicate")
    letter = F.when(must_go, _MUST_GO).when(F.col("fault") == "truncated", F.translate(F.upper(initial), "-", "_")).otherwise(initial)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = placed.groupBy("id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list(F.struct("rank", letter.alias("letter"), initial.alias("role")))).alias("_turns"),
    )
    found = found.withColumns({c: F.array_join(f"_turns.{c}", "") for c in ("letter", "role")}).drop("_turns")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = [cheapest_edits(turns) for turns in frame["letter"]]
            frame["illegal"] = [sum(a + b not in ("su", "ua", "au") for a, b in zip(r, r[1:])) for r in frame["role"]]
            frame["cost"], frame["edits"] = [c for c, _ in best], [e for _, e in best]
            frame["lines"] = [_lines(turns, e) for turns, (_, e) in zip(frame["letter"], best)]
            yield frame.drop(columns=["letter", "role"])

    kind = rows.schema[id_col].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    report = found.mapInPandas(search, f"id {kind}, {counts}, edits string, lines array<struct<at:long,role:string>>").checkpoint()
    lines = report.select(F.col("id").alias("_id"), F.posexplode("lines").alias("position", "_line"))
    old = placed.select("id", "rank", F.col("role").alias("_role"), "text")
    turns = lines.join(old, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_line.at") == F.col("rank")), "left")
    turns = turns.select(
        F.col("_id").alias("id"), "position", F.coalesce("_line.role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repair(report.drop("lines"), turns)
