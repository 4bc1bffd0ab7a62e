"""Repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A conversation is well formed when its roles follow the grammar

    conversation -> nothing | system? pairs      pairs -> pairs user assistant | user assistant

A generalised parser reads the turns in order.  Where the grammar doesn't fit it edits:
it may delete a turn, give it another role or insert an empty one, at a cost.  All
ways to read the turns so far are kept as one graph: stacks with the same top continue
alike, so of those only the cheapest stays, and each top points to the reading it came
from.  The cheapest accepted reading at the end is the repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WHITE = " \t\n\x0b\x0c\r"
USER, ASSISTANT = "user", "assistant"

# What is on top of the stack, and what a role (by its initial) makes of it.  A
# user turn and its answer are reduced to "pairs", whatever lies below them.
STEPS = {("empty", "s"): "system", ("empty", "u"): "user", ("system", "u"): "user",
         ("user", "a"): "pairs", ("pairs", "u"): "user"}
ACCEPTED = ("empty", "pairs")
# The role that may be given to a turn, or inserted, under each top.
WANTED = {"empty": USER, "system": USER, "user": ASSISTANT, "pairs": USER}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5


class Reading(NamedTuple):
    """One way to read the turns so far: its cost, its edits and its last turn."""
    cost: int
    audit: str
    before: "Reading | None"
    turn: tuple[str, str] | None


def insert_turns(tops: dict[str, Reading]) -> None:
    """Add what becomes possible by inserting empty turns."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        old, role = tops[top], WANTED[top]
        new = Reading(old.cost + INSERT_COST, old.audit + "I", old, (role, ""))
        reached = STEPS[top, role[0]]
        if reached not in tops or new[:2] < tops[reached][:2]:
            tops[reached] = new
            waiting.append(reached)


def repair(turns: Iterator[tuple[str, str, str | None]]) -> Reading:
    """The cheapest reading of ``(role, text, fault)``; of equally cheap ones the
    one whose edits (K keep, R rerole, D delete, I insert) come first as text."""
    tops = {"empty": Reading(0, "", None, None)}
    insert_turns(tops)
    for role, text, fault in turns:
        after: dict[str, Reading] = {}

        def offer(top: str, new: Reading) -> None:
            if top not in after or new[:2] < after[top][:2]:
                after[top] = new

        for top, old in tops.items():
            offer(top, Reading(old.cost + DELETE_COST, old.audit + "D", old, None))
            if fault in ("blank", "duplicate"):
                continue
            cost = old.cost + (TRUNCATED_COST if fault else 0)
            if (top, role[:1]) in STEPS:
                offer(STEPS[top, role[:1]], Reading(cost, old.audit + "K", old, (role, text)))
            given = WANTED[top]
            offer(STEPS[top, given[0]], Reading(cost + REROLE_COST, old.audit + "R", old, (given, text)))
        insert_turns(after)
        tops = after
    return min((tops[top] for top in ACCEPTED if top in tops), key=itemgetter(0, 1))


def with_faults(turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str | None]]:
    """Each turn with its first fault, if any."""
    seen = set()
    for role, text in turns:
        body = text.rstrip(WHITE)
        known = (role, text) in seen
        seen.add((role, text))
        yield role, text, ("blank" if not body else "duplicate" if known
                           else "truncated" if body[-1] not in ".!?" else None)


REPORT = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
          "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
          "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
REPORT_DDL = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired array<struct<role: string, text: string>>")


def examine(rows: list[tuple[int | None, str, str]]) -> tuple:
    """The report on one conversation's ``(turn, role, text)`` in order."""
    turns = list(with_faults((role, text) for _, role, text in rows))
    faults = [fault for _, _, fault in turns]
    numbers = {number for number, _, _ in rows if number is not None}
    initials = [role[:1] for role, _, _ in turns]
    best = repair(turns)
    repaired, at = [], best
    while at is not None:
        if at.turn is not None:
            repaired.append({"role": at.turn[0], "text": at.turn[1]})
        at = at.before
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            best.cost, best.audit, repaired[::-1])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults, the
    ``cost`` and edits (``audit``) of the cheapest repair, and the ``repaired`` turns.

    Turns are read by number, nulls first, equal numbers by role and text.  ``gaps``
    counts missing numbers; a turn without text is ``blank``, one with the role and
    text of an earlier turn ``duplicate``, one that doesn't end a sentence ``truncated`` (the first that holds counts);
    ``illegal`` counts neighbours whose roles can't follow each other.  A null role or text
    counts as one space; turns with a null ``conv_id`` form one conversation.  An empty
    table gives no rows.  A conversation is parsed in one task, which holds its turns.
    """
    key = turns.schema["conv_id"].dataType
    kind = to_arrow_type(key)
    in_order = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                             *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
                .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        ids, reports, size = [], [], 0

        def record() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*reports), REPORT.values())]
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), *columns], ["conv_id", *REPORT])

        for conversation, group in groupby(rows, key=itemgetter(0)):
            group = [row[1:] for row in group]
            ids.append(conversation)
            reports.append(examine(group))
            size += len(group)
            if size >= 10_000:
                yield record()
                ids, reports, size = [], [], 0
        if ids:
            yield record()

    return in_order.mapInArrow(parse, f"conv_id {key.simpleString()}, {REPORT_DDL}")
