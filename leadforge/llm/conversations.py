"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation should read ``(system? (user assistant)+)?``.  Its cheapest repair is a shortest path
over nodes (row, what the repaired conversation ends with).  Many repairs may cost the same; an
audit names each edit by its initial, and the ASCII-least audit wins.  To find it without comparing
whole audits, the nodes are ranked by the first 1, 2, 4, 8, ... edits of their least audit, each
ranking made from two looks at the last one through pointers that double their reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.llm.buckets import groups

EDITS = np.frombuffer(b"DIKR", np.uint8)  # delete, insert, keep, rerole, in ASCII order
DELETE, INSERT, KEEP, REROLE, STOP = range(5)
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
NEVER = 1 << 40

#: What a repaired conversation ends with: nothing yet, a system turn, a user turn or an answer.
EMPTY, SYSTEM, USER, ANSWER = range(4)
#: For each end, the one role of user and assistant that may follow.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ANSWER, ANSWER: USER}
#: For each initial of a role, the ends it may follow and the end it makes.
FOLLOWS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ANSWER: USER}, "a": {USER: ANSWER}}
INITIALS = "sua"  # numbered from 1; a role with another initial is 0 and can't be kept
NAMES = {USER: "user", ANSWER: "assistant"}
WHITE = " \t\n\x0b\f\r"

PLAN = ("conv_id long, rows long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string")
TURNS = "conv_id long, position long, edit string, role string, text string"


@lru_cache(maxsize=None)
def _step(initial: int, fault: int, onward: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[tuple[int, ...], ...]]:
    """One row of the cost table, from the costs ``onward`` of what follows it; see ``_cheapest``."""
    late = CUT_OFF_COST if fault == TRUNCATED else 0
    choices = []
    for end in range(4):
        found = {DELETE: (DELETE_COST + onward[end], 1, end)}
        if fault in (SOUND, TRUNCATED):
            kept = FOLLOWS[INITIALS[initial - 1]].get(end) if initial else None
            if kept is not None:
                found[KEEP] = late + onward[kept], 1, kept
            found[REROLE] = REROLE_COST + late + onward[NEXT[end]], 1, NEXT[end]
        choices.append(found)
    return _cheapest(choices)


def _cheapest(choices: list[dict[int, tuple[int, int, int]]]) -> tuple[int, tuple[int, ...], tuple[tuple[int, ...], ...]]:
    """Add inserts to each end's ``choices`` (edit: cost, rows passed, new end) and keep the cheapest.

    Returns the least cost, what each end costs beyond it, and per end where each edit leads: 4 for
    a row passed plus the new end, or -1 if the edit is not among the cheapest.
    """
    costs = [min(found.values())[0] for found in choices]
    for _ in range(3):  # more inserts in a row never pay
        costs = [min(cost, INSERT_COST + costs[NEXT[end]]) for end, cost in enumerate(costs)]
    leads = []
    for end, found in enumerate(choices):
        found = found | {INSERT: (INSERT_COST + costs[NEXT[end]], 0, NEXT[end])}
        leads.append(tuple(4 * found[edit][1] + found[edit][2] if edit in found and found[edit][0] == costs[end] else -1
                           for edit in range(5)))
    least = min(costs)
    return least, tuple(cost - least for cost in costs), tuple(leads)


#: Behind the last row only inserts are left; a conversation may end empty or with an answer.
END_COSTS = _cheapest([{STOP: (0 if end in (EMPTY, ANSWER) else NEVER, 0, end)} for end in range(4)])


def rank_paths(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Rank nodes by their least audit.

    ``targets`` has a row per node and a column per edit, in ASCII order: the node that the edit
    leads to, or -1.  Final nodes lead to themselves.  Since each edit leads to one node, the least
    first edit also fixes the way on, and two looks at the ranks of one length give those of twice
    the length.  Returns each node's rank (equal for equal audits), its edit, and the pointers that
    skip 1, 2, 4, ... edits.
    """
    edits = (targets >= 0).argmax(1)
    pointers = [targets[np.arange(len(targets)), edits]]
    rank = edits
    while not np.array_equal(pointers[-1], pointers[-1][pointers[-1]]):
        jump = pointers[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
        pointers.append(jump[jump])
    return rank, edits, pointers


def audits(initials: np.ndarray, faults: np.ndarray, starts: np.ndarray) -> tuple[list[int], list[str]]:
    """Cost and least audit of each conversation; ``starts`` are the bounds of its turns in both arrays."""
    costs, rows, known = [], [], {}
    for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
        total, onward, leads = END_COSTS
        found = [known.setdefault(leads, len(known))]
        for initial, fault in zip(initials[first:last][::-1].tolist(), faults[first:last][::-1].tolist()):
            least, onward, leads = _step(initial, fault, onward)
            total += least
            found.append(known.setdefault(leads, len(known)))
        costs.append(total + onward[EMPTY])
        rows += found[::-1]
    leads = np.array(list(known), np.int64)[rows]  # row, end, edit
    targets = np.where(leads < 0, -1, leads + 4 * np.arange(len(leads))[:, None, None]).reshape(-1, leads.shape[2])
    rank, edits, pointers = rank_paths(targets)
    begin = 4 * (starts[:-1] + np.arange(len(starts) - 1)) + EMPTY  # a conversation has one row more than turns
    read: dict[int, str] = {}
    for node, size in zip(begin.tolist(), np.diff(starts).tolist()):
        if int(rank[node]) not in read:
            most = 4 * size + 4  # up to three inserts before each turn and at the end
            steps = np.arange(min(most, 1 << len(pointers)))  # the last pointer skips the rest of any audit
            path = np.full(len(steps), node)
            for power, jump in enumerate(pointers):
                on = (steps >> power & 1).astype(bool)
                path[on] = jump[path[on]]
            found = edits[path]
            read[int(rank[node])] = EDITS[found[found != STOP]].tobytes().decode()
    return costs, [read[at] for at in rank[begin].tolist()]


def _prepared(turns: DataFrame) -> DataFrame:
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text"))
    return rows.where("conv_id is not null").withColumn("print", F.md5(F.col("text").cast("binary")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its cheapest repair and the audit of edits.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text counts as one space, extra
    columns are ignored.  Rows are taken by turn, null turns first, equal turns by role and the
    text's digest.  A turn's first fault counts: ``blank`` (only white space), ``duplicate`` (role
    and text seen earlier) or ``truncated`` (does not end with ``.``, ``!`` or ``?``).  ``gaps``
    counts missing turn numbers, ``illegal`` neighbours other than system-user, user-assistant and
    assistant-user.  Keeping a turn costs 0, a new role 1, deleting it 2 and inserting an empty one
    5; a truncated turn that stays adds 5, blank and duplicate ones must go.  Rows without a
    conversation id belong to none and are left out.

    Only digests and marks of the turns are shuffled here, so a task holds a few bytes per turn of
    its longest conversation, and never the texts.
    """
    bare, initial = F.rtrim("text", F.lit(WHITE)), F.left("role", F.lit(1))
    complete = F.right(bare, F.lit(1)).isin(".", "!", "?")
    narrow = _prepared(turns).select(
        "conv_id", "turn", "role", "print",
        F.when(bare == "", BLANK).when(complete, SOUND).otherwise(TRUNCATED).alias("fault"),
        F.array_position(F.array(*map(F.lit, INITIALS)), initial).cast("int").alias("initial"))
    same = Window.partitionBy("conv_id", "role", "print").orderBy(F.col("turn").asc_nulls_first())
    again = (F.row_number().over(same) > 1) & (F.col("fault") != BLANK)
    ordered = narrow.repartition("conv_id").withColumn("fault", F.when(again, DUPLICATE).otherwise(F.col("fault"))).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "print")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "conv_id"):
            ids, fault, initial = (table[name].to_numpy() for name in ("conv_id", "fault", "initial"))
            known = np.asarray(table["turn"].is_valid())
            turn = table["turn"].fill_null(0).to_numpy()
            starts = np.r_[0, np.flatnonzero(np.diff(ids)) + 1, len(ids)]
            first = starts[:-1]
            inner = np.r_[False, ids[1:] == ids[:-1]]  # has a neighbour before it
            before, legal = np.r_[0, initial[:-1]], [(1, 2), (2, 3), (3, 2)]
            illegal = inner & ~np.any([(before == a) & (initial == b) for a, b in legal], 0)
            new = known & ~(inner & np.r_[False, known[:-1]] & (turn == np.r_[0, turn[:-1]]))
            some = np.add.reduceat(new, first, dtype=np.int64)
            lowest = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), first)
            gaps = np.where(some > 0, turn[starts[1:] - 1] - np.where(some > 0, lowest, 0) + 1 - some, 0)
            costs, found = audits(initial, fault, starts)
            counts = [np.add.reduceat(fault == kind, first, dtype=np.int64) for kind in (BLANK, DUPLICATE, TRUNCATED)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first]), pa.array(np.diff(starts)), pa.array(gaps), *map(pa.array, counts),
                 pa.array(np.add.reduceat(illegal, first, dtype=np.int64)), pa.array(costs, pa.int64()),
                 pa.array(found, pa.string())],
                [field.split()[0] for field in PLAN.split(", ")])

    return ordered.select("conv_id", "turn", "fault", "initial").mapInArrow(plan, PLAN)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans`` leave or add, each with its ``position`` from 0 and its edit's initial.

    A conversation's rows stand in one partition in their order.  They are read as a stream, so a
    very long conversation needs no more memory than a short one.
    """
    rows = _prepared(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "print", "text")
    heads = plans.select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(""), F.lit(""), "audit")
    ordered = heads.union(rows).toDF(*rows.columns).repartition("conv_id").sortWithinPartitions(
        "conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "print")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, end, position = "", 0, EMPTY, 0
        for batch in batches:
            out: list[tuple[int, int, str, str, str]] = []

            for conv_id, kind, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "kind", "role", "text"))):
                if kind == 0:
                    audit, at, end, position = text, 0, EMPTY, 0
                else:
                    what = audit[at]
                    at += 1
                    if what != "D":
                        end = FOLLOWS[role[0]][end] if what == "K" else NEXT[end]
                        out.append((conv_id, position, what, role if what == "K" else NAMES[end], text))
                        position += 1
                while audit[at:at + 1] == "I":  # inserts stand before the next row
                    end = NEXT[end]
                    out.append((conv_id, position, "I", NAMES[end], ""))
                    at, position = at + 1, position + 1
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                             [field.split()[0] for field in TURNS.split(", ")])

    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(edit, TURNS)
