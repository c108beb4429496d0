"""Repair of conversations: the cheapest edits that make turns alternate again.

A whole conversation may start with a system turn and then has user and assistant turns in
pairs.  Turns are kept, given another role, deleted or inserted, each at a price.  The cheapest
edits are found by branch and bound: a depth-first search with a stack, cut where the price so
far and the least that the rest can cost exceed the best whole repair, or where the same point
was reached for less.  Of equally cheap repairs the one whose initials come first is taken.

The search sees the role and the faults of each turn, some 70 bytes.  Texts stay in their rows,
which are spread over the cluster by conversation and turn, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.frames import WORD, running_totals, saved

#: Price of each edit, by its initial: keep, change the role, delete, insert.
PRICES = {"K": 0, "R": 2, "D": 3, "I": 2}
#: A truncated turn that stays costs this much more.
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}


class Turn(NamedTuple):
    """What the search knows of a turn."""

    role: str  # initial of its role
    gone: bool  # it must be deleted
    price: int  # of leaving it in


#: Roles a conversation can have last, "" at its start, with the one that must follow each.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: It may end after these.
WHOLE = ("", "a")


def _edits_of(turn: Turn, last: str) -> Iterator[tuple[str, int, str]]:
    """The edits that ``turn`` allows after ``last``: initial, price and the role that is last then."""
    yield "D", PRICES["D"], last
    if not turn.gone:
        if turn.role == NEXT[last] or (turn.role == "s" and not last):
            yield "K", PRICES["K"] + turn.price, turn.role
        yield "R", PRICES["R"] + turn.price, NEXT[last]


def suffix_bounds(turns: list[Turn]) -> dict[str, array]:
    """What turn i and all after it cost at least, for each role that can be last before it."""
    bounds = {last: array("q", bytes(8 * (len(turns) + 1))) for last in NEXT}
    for at in range(len(turns), -1, -1):
        if at == len(turns):
            least = {last: 0 if last in WHOLE else 2 * PRICES["I"] for last in NEXT}
        else:
            least = {last: min(p + bounds[then][at + 1] for _, p, then in _edits_of(turns[at], last)) for last in NEXT}
        for last, following in NEXT.items():  # after two insertions the same role is last again
            inserted = min(PRICES["I"] + least[following], 2 * PRICES["I"] + least[NEXT[following]])
            bounds[last][at] = min(least[last], inserted)
    return bounds


def cheapest_edits(turns: list[Turn]) -> str:
    """Initials of the cheapest edits of a conversation, in order; of equal ones, the first in ASCII order."""
    bounds = suffix_bounds(turns)
    best: tuple[int, str | None] = bounds[""][0], None  # no repair costs less than the bound of all turns
    reached = {last: array("q", [best[0] + 1]) * (len(turns) + 1) for last in NEXT}  # least price so far
    edits: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        at, last, price, done, edit = stack.pop()
        # Edits are tried in ASCII order, so what comes later must be cheaper to be better.
        if reached[last][at] <= price or price + bounds[last][at] > best[0] - (best[1] is not None):
            continue
        reached[last][at] = price
        edits[done:] = edit
        if at == len(turns) and last in WHOLE:
            best = price, "".join(edits)
            continue
        steps = [("I", PRICES["I"], NEXT[last], at)]
        if at < len(turns):
            steps += [(*step, at + 1) for step in _edits_of(turns[at], last)]
        for edit, more, then, to in sorted(steps, reverse=True):
            stack.append((to, then, price + more, len(edits), edit))
    return best[1] or ""


def edits_by_turn(turns: list[Turn]) -> Iterator[tuple[str, str]]:
    """For each turn its edits and the initials of the roles they leave ("-": none).

    Insertions stand before the edit of the turn that they precede; the last ones follow it.
    """
    last, done, held, at = "", None, ("", ""), 0
    for edit in cheapest_edits(turns):
        role = "-" if edit == "D" else turns[at].role if edit == "K" else NEXT[last]
        last, held = last if edit == "D" else role, (held[0] + edit, held[1] + role)
        if edit != "I":
            if done:
                yield done
            done, held, at = held, ("", ""), at + 1
    if done:
        yield done[0] + held[0], done[1] + held[1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches, one after the other."""
    return chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns]) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


class _Turns(dict):
    """One object for all turns that are alike to the search, so a turn takes a few bytes."""

    def __missing__(self, known: tuple) -> Turn:
        return self.setdefault(known, Turn(*known))


_TURNS = _Turns()


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        for _, turns in groupby(_rows(batches), itemgetter(0)):
            first = next(turns)
            edits = edits_by_turn([_TURNS[turn[2:]] for turn in chain([first], turns)])
            for number, edit in enumerate(edits, first[1]):  # the rows of a conversation are numbered on end
                yield number, *edit

    yield from _batches(found(), pa.schema([("row", pa.int64()), ("edits", pa.string()), ("roles", pa.string())]))


def repair(turns: DataFrame) -> DataFrame:
    """Edit every conversation of ``turns`` (conv_id, turn, role, text) so that its turns alternate.

    Returns one row per edit: conv_id, row (number of the turn, over all conversations), nth (of
    the edits at that turn), edit (initial), price, role and text after it (null once deleted),
    turn, role_before and fault, of which an insertion has none.  The rows with a role are the
    repaired conversations, in the order of row and nth.

    Turns are read in the order of turn (null first), role and text, so the result is the same for
    any order of rows.  A turn without text or with white space only is blank, one that equals an
    earlier turn of its conversation in role and text is a duplicate, and one that does not end in
    a full stop, question or exclamation mark is truncated.  The first two are deleted.  Rows with
    a null conv_id are one conversation.  Other columns are not used.
    """
    text = F.coalesce("text", F.lit(""))
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.xxhash64("text")]
    numbered = saved(running_totals(turns.select("conv_id", "turn", "role", "text"), order, {"row": F.lit(1)}), "turns")
    same = [F.col("conv_id"), F.col("role"), F.sha2(text, 256)]
    firsts = numbered.groupBy(*same).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    fault = (
        F.when(~text.rlike(WORD), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    judged = saved(
        numbered.select("row", "conv_id", "turn", "role", "text").join(firsts, "row", "left").withColumn("fault", fault),
        "judged",
    )
    known = judged.select(
        "conv_id",
        "row",
        F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("role"),
        F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("gone"),
        F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0).alias("price"),
    )
    edits = saved(
        known.repartition("conv_id")
        .sortWithinPartitions("conv_id", "row")
        .mapInArrow(_find_edits, "row long, edits string, roles string"),
        "edits",
    )
    each = judged.join(edits, "row").select("*", F.posexplode(F.split("edits", "")).alias("nth", "edit"))
    inserted, deleted = F.col("edit") == "I", F.col("edit") == "D"
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.substring("roles", F.col("nth") + 1, F.lit(1))]
    price = F.create_map(*[F.lit(x) for pair in PRICES.items() for x in pair])[F.col("edit")]
    stays = (F.col("fault") == "truncated") & ~inserted & ~deleted

    def of_turn(column: str) -> Column:
        return F.when(~inserted, F.col(column))

    return each.select(
        "conv_id",
        "row",
        "nth",
        "edit",
        (price + F.when(stays, TRUNCATED).otherwise(0)).alias("price"),
        F.when(F.col("edit") == "K", F.col("role")).when(~deleted, role).alias("role"),
        F.when(inserted, "").when(~deleted, F.col("text")).alias("text"),
        of_turn("turn").alias("turn"),
        of_turn("role").alias("role_before"),
        of_turn("fault").alias("fault"),
    )


_REPORT = pa.schema(
    [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _report(edits: Iterator[tuple]) -> tuple:
    """Figures of one conversation, from its edits in order."""
    counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    turns, first, previous_turn, previous_role = 0, None, None, None
    illegal, cost, audit, digest, joint = 0, 0, [], hashlib.sha256(), ""
    for _, edit, price, role, text, turn, role_before, fault in edits:
        audit.append(edit)
        cost += price
        if edit != "D":
            digest.update(f"{joint}{role or ''}:{text or ''}".encode())
            joint = "\n"
        if edit == "I":
            continue
        if fault:
            counts[fault] += 1
        if turn is not None and turn != previous_turn:
            first = turn if first is None else first
            turns, previous_turn = turns + 1, turn
        initial = (role_before or "")[:1]
        illegal += previous_role is not None and previous_role + initial not in ("su", "ua", "au")
        previous_role = initial
    gaps = 0 if first is None else previous_turn - first + 1 - turns
    return gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def reports(edits: DataFrame) -> DataFrame:
    """What ``repair`` found and did, one row per conversation.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate
    and truncated turns, illegal (neighbours whose roles may not follow each other, before the
    repair), cost, audit (initials of all edits) and the SHA-256 of the repaired conversation, a
    line ``role:text`` per turn.  Texts pass by one at a time, so a long conversation needs no
    more memory than its audit.
    """
    conv_id = edits.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "edit", "price", "role", "text", "turn", "role_before", "fault"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, *_report(of)) for conv, of in groupby(_rows(batches), itemgetter(0)))
        kind = pa.string() if conv_id == "string" else pa.int64()
        yield from _batches(rows, pa.schema([("conv_id", kind), *_REPORT]))

    figures = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _REPORT)
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "row", "nth")
    return ordered.select(*columns).mapInArrow(summed, f"conv_id {'string' if conv_id == 'string' else 'long'}, {figures}")
