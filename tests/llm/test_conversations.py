"""Conversation repair against a plain search over all repairs.  All turns are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from leadforge.llm.conversations import rank_paths, repair_plans, repaired_turns

FOLLOWS = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple[str, str]]) -> tuple[list[int], int, str]:
    """Faults per kind, least cost and least audit, from the best audit for every possible last role."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.rstrip(" \t\n\x0b\f\r")
        faults.append(1 if not bare else 2 if (role, text) in seen else 3 if bare[-1] not in ".!?" else 0)
        seen.add((role, text))

    def with_inserts(best):
        for _ in range(4):
            for end, (cost, audit) in list(best.items()):
                best[NEXT[end]] = min(best.get(NEXT[end], (10 ** 9, "")), (cost + 5, audit + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for (role, _), fault in zip(rows, faults):
        new: dict[str, tuple[int, str]] = {}
        for end, (cost, audit) in best.items():
            ways = [(end, cost + 2, "D")]
            if fault in (0, 3):
                late = cost + 5 * (fault == 3)
                ways.append((NEXT[end], late + 1, "R"))
                ways += [(FOLLOWS[role[:1]][end], late, "K")] if end in FOLLOWS.get(role[:1], {}) else []
            for after, total, edit in ways:
                new[after] = min(new.get(after, (10 ** 9, "")), (total, audit + edit))
        best = with_inserts(new)
    return [faults.count(k) for k in (1, 2, 3)], *min(best[end] for end in ("", "a") if end in best)


def applied(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    out, left = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        last = out[-1][0][0] if out else ""
        out.append((role if edit == "K" else NAMES[NEXT[last]], text))
    return out


def test_repairs_match_a_search_over_all_repairs(spark):
    draw = random.Random(7)
    turns = {}
    for conv in range(300):
        size = 400 if conv == 5 else draw.randint(1, 9)
        turns[conv] = [(draw.choice(["user", "assistant", "assistant", "system", "tool", ""]),
                        draw.choice(["Yes.", "No!  \n", "and then", "", " \t", "What?", f"Number {draw.random()}."])) for _ in range(size)]
    rows = [(conv, turn, role, text, "clash") for conv, found in turns.items() for turn, (role, text) in enumerate(found)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(7)
    plans = repair_plans(df).cache()
    for plan in plans.collect():
        faults, cost, audit = cheapest(turns[plan.conv_id])
        assert ([plan.blank, plan.duplicate, plan.truncated], plan.cost, plan.audit) == (faults, cost, audit)
        initials = [role[:1] for role, _ in turns[plan.conv_id]]
        assert plan.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    got: dict[int, list] = {conv: [] for conv in turns}
    for row in sorted(repaired_turns(df, plans).collect(), key=lambda row: (row.conv_id, row.position)):
        got[row.conv_id].append((row.role, row.text))
    assert got == {plan.conv_id: applied(turns[plan.conv_id], plan.audit) for plan in plans.collect()}


def test_null_turns_repeated_turns_and_gaps(spark):
    rows = [(1, None, "system", "Rules."), (1, 3, "user", "Hm?"), (1, 3, "user", "Hm?"), (1, 7, "assistant", "So."),
            (2, None, None, None), (None, 1, "user", "Lost."), (3, 5, "user", "Alone?"), (3, 6, "assistant", "No.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row.conv_id: (row.rows, row.gaps, row.blank, row.duplicate, row.audit) for row in repair_plans(df).collect()}
    assert got == {1: (4, 3, 0, 1, "KKDK"), 2: (1, 0, 1, 0, "D"), 3: (2, 0, 0, 0, "KK")}
    assert repair_plans(df.limit(0)).collect() == []


def test_ranks_order_nodes_by_what_they_read():
    draw = np.random.default_rng(3)
    nodes = 60
    targets = np.full((nodes, 3), -1)
    for node in range(nodes - 1):
        for edit in draw.choice(2, draw.integers(1, 3), replace=False):
            targets[node, edit] = draw.integers(node + 1, nodes)
    targets[-1, 2] = nodes - 1
    rank, edits, _ = rank_paths(targets)

    def read(node: int) -> str:
        return str(edits[node]) + (read(targets[node, edits[node]]) if node < nodes - 1 else "")

    texts = [read(node).ljust(nodes, "2") for node in range(nodes)]
    order = {text: k for k, text in enumerate(sorted(set(texts)))}
    assert rank.tolist() == [order[text] for text in texts]
