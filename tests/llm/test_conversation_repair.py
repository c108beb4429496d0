"""Repaired conversations against an exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

from corpora import words
from oddsboard.llm.conversation_repair import NEXT, Turn, cheapest_edits, repair, reports

SPACES = " \t\n\v\f\r"


def _cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Price and edits of the best repair, all partial repairs tried in order of price and initials."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        price, edits, at, last = heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return price, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        heappush(heap, (price + 2, edits + "I", at, NEXT[last]))
        if at < len(turns):
            turn = turns[at]
            heappush(heap, (price + 3, edits + "D", at + 1, last))
            if not turn.gone:
                heappush(heap, (price + 2 + turn.price, edits + "R", at + 1, NEXT[last]))
                if turn.role == NEXT[last] or (turn.role == "s" and not last):
                    heappush(heap, (price + turn.price, edits + "K", at + 1, turn.role))


def test_cheapest_edits():
    draw = random.Random(6)
    for roles in ("suaua?", "ua", "s", "?"):
        for _ in range(1500):
            lots = [(draw.choice(roles), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randint(0, 14))]
            turns = [Turn(role, gone, int(cut and not gone)) for role, gone, cut in lots]
            assert cheapest_edits(turns) == _cheapest(turns)[1]
    assert cheapest_edits([Turn("u", False, 0), Turn("a", False, 0)] * 20_000) == "K" * 40_000


def _report(rows: list[tuple]) -> tuple:
    """What must be reported of the (turn, role, text) of one conversation."""
    counts, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        stripped = (text or "").strip(SPACES)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append(Turn((role or "")[:1], fault in ("blank", "duplicate"), int(fault == "truncated")))
    price, audit = _cheapest(turns)
    lines, last, at = [], "", 0
    for edit in audit:
        if edit != "D":
            last = turns[at].role if edit == "K" else NEXT[last]
            role = rows[at][1] if edit == "K" else {"u": "user", "a": "assistant"}[last]
            lines.append(f"{role}:{'' if edit == 'I' else rows[at][2]}")
        at += edit != "I"
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a.role + b.role not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return gaps, *counts.values(), illegal, price, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports(spark):
    draw = random.Random(7)
    texts = ["Yes.", "No!", "Why? \n", "cut", "", " \t", None, "é中。", "Fine."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    rows = []
    for conv in [None, *range(150)]:
        numbers = sorted(draw.sample(range(20), draw.randint(1, 9)))
        rows += [(conv, n if i or draw.random() < 0.9 else None, draw.choice(roles), draw.choice(texts)) for i, n in enumerate(numbers)]
    long = " ".join(words(5, 5000)) + "."
    rows += [(999, i, roles[i % 2], long if i == 2 else f"{i}.") for i in range(300)]
    schema = "conv_id long, turn long, role string, text string, row int, edits string"
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], schema).repartition(4)
    got = {r[0]: tuple(r)[1:] for r in reports(repair(turns)).collect()}
    of: dict = {}
    for conv, *turn in rows:
        of.setdefault(conv, []).append(tuple(turn))
    assert got == {conv: _report(sorted(t, key=lambda r: (r[0] is not None, r[0]))) for conv, t in of.items()}
    assert reports(repair(turns.limit(0))).count() == 0


def test_order_of_rows_does_not_matter(spark):
    rows = [(1, None, "user", "b."), (1, None, "user", "a."), (1, 3, "user", "a."), (1, 3, "user", "a."), (1, 3, "assistant", "c.")]
    schema = "conv_id string, turn long, role string, text string"
    frames = [spark.createDataFrame([(str(c), *r) for c, *r in some], schema) for some in (rows, rows[::-1])]
    first, second = [sorted(repair(f).collect(), key=lambda r: (r["row"], r["nth"])) for f in frames]
    assert first == second and [r["fault"] for r in first if r["edit"] != "I"].count("duplicate") == 2
