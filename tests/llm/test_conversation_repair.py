"""Conversation repair compared with a search that tries all edits in the order of their cost."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

import pytest

from adlens.llm import conversation_repair
from adlens.llm.conversation_repair import cheapest_edits, repair_conversations

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def _repaired(turns):
    """Cost, edits and turns of the best repair of (role, text, fault) turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        made = next(r for r in NEXT[last] if r != "s")
        name = {"u": "user", "a": "assistant"}[made]
        heapq.heappush(heap, (cost + 3, edits + "I", at, made, (*out, (name, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, made, (*out, (name, text))))
                if role[:1] in NEXT[last] and role:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[0], (*out, (role, text))))


@pytest.mark.parametrize("stretch", [1, 5, 16])
def test_edits_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    names = {"s": "system", "u": "user", "a": "assistant", "-": "tool"}
    for n in range(2000):
        letters = "".join(rng.choice("suaSUA_-x" if n % 2 else "uauauUAx") for _ in range(rng.randint(0, 14)))
        faults = ["blank" if c == "x" else "truncated" if c in "SUA_" else None for c in letters]
        turns = [(names.get(c.lower().replace("_", "-"), ""), "", f) for c, f in zip(letters, faults)]
        assert cheapest_edits(letters) == _repaired(turns)[:2], letters


def test_long_conversations_take_little_time():
    rng = random.Random(1)
    cost, edits = cheapest_edits("".join(rng.choice("suaSUA_-x") for _ in range(20_000)))
    assert cost and len(edits) >= 20_000


def _expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    want = {}
    for conv, own in conversations.items():
        seen, turns, counts = set(), [], defaultdict(int)
        for _, _, role, text in sorted(own):
            said = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
            seen.add((role, text))
            counts[fault] += 1
            turns.append((role, text, fault))
        numbers = [t for known, t, _, _ in own if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, edits, lines = _repaired(turns)
        want[conv] = (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits, lines)
    return want


def test_report_and_turns(spark):
    # made-up chat turns for the test, with faults of all kinds
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", "Yes. \n", "", " \t", None, "é。", "x.y"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (-1, None, None, None), (-2, 5, "system", "Be kind.")]
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            row = (conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2]), roles[turn % 2] if rng.random() < 0.7 else rng.choice(roles), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    rows += [(1000, n, ("user", "assistant")[n % 2], f"Number {n % 90}.") for n in range(300)]
    df = spark.createDataFrame(rows, "edits long, turn long, rank string, text string")  # names that the operator uses too
    found = repair_conversations(df, "edits", "turn", "rank", "text")
    lines = defaultdict(dict)
    for r in found.turns.collect():
        lines[r.id][r.position] = (r.role, r.text)
    got = {
        r.id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits, [lines[r.id][p] for p in sorted(lines[r.id])])
        for r in found.report.collect()
    }
    assert got == _expected(rows)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv long, turn int, role string, text string")
    found = repair_conversations(none, "conv", "turn", "role", "text")
    assert found.report.count() == found.turns.count() == 0
