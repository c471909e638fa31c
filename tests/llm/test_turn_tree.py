"""The conversation tree against a tree built turn by turn in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from quotemill.llm import turn_tree

SCHEMA = "conv_id long, turn int, role string, text string, node long, path string"


def expected_tree(rows) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members = defaultdict(list)
    for c, own in turns.items():
        h = crc32(str(c).encode()) % 9
        rebuilt = turns.get(c - c % 5, [])[:h] + own[h:]
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].append((c, d == len(rebuilt)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = (sum(s[0] for s in below) or 1, saved + sum(s[1] for s in below))
    name = {node: min(c for c, _ in convs) for node, convs in members.items()}
    return {
        (
            name[node], len(node), name[node[:-1]] if node else None, len(convs), len(children[node]), *sums[node],
            sha256(",".join(str(c) for c, end in sorted(convs) if end).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def made_up_turns() -> list[tuple]:
    """Chat turns made up for the test: few different texts, null and repeated turns, one very long conversation."""
    pick = random.Random(3)
    rows = []
    for conv in [*range(0, 120), 1003, 1004]:
        for turn in range(pick.randint(1, 9)):
            text = pick.choice(["hi", "é", "", None, "ok " * 50, f"own {conv}"]) if turn > 1 else "hello"
            rows.append((conv, None if pick.random() < 0.05 else turn, pick.choice(["user", "user", None]), text))
    rows += [(500, turn, "user", f"line {turn % 7}") for turn in range(700)]
    return rows + rows[:20]


def test_tree_of_made_up_conversations(spark):
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, 1, "own") for r in rows], SCHEMA)
    found = turn_tree.conversation_tree(table).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected_tree(rows)


@pytest.mark.parametrize("small", [1, 10_000])
def test_sums_do_not_depend_on_where_the_tree_is_cut(spark, small):
    table = spark.createDataFrame([(*r, 1, "own") for r in made_up_turns()[:300]], SCHEMA)
    nodes, _ = turn_tree.tree_nodes(turn_tree.with_shared_starts(turn_tree.ordered_turns(table)))
    # The sum of conversations over a subtree is what the weight of its top counts.
    sums = turn_tree.subtree_sums(nodes, ["n_convs"], small).join(nodes, ["node", "depth"])
    assert sums.where("sum_n_convs <> weight").count() == 0 and sums.count() == nodes.count()


def test_no_conversations(spark):
    assert turn_tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
