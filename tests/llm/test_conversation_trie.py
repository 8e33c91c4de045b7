"""The prefix trie against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from orchard.llm import conversation_trie as T

FIELDS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes of the trie, from the definition."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows_of(conversations):
    return [(c, k, role, text, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def check(spark, conversations, parts=3):
    turns = spark.createDataFrame(rows_of(conversations), FIELDS).repartition(parts)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in T.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(conversations)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_conversations(spark, seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "é", "ab"]))
    found = {}
    for c in rng.sample(range(-50, 20_000), 120):
        begun = rng.choice(list(found.values()) or [[]])[: rng.randint(0, 12)]
        found[c] = begun + [turn() for _ in range(rng.randint(0, 6))]
    check(spark, found)


def test_copies_and_one_long_conversation(spark):
    """A third of all rows in one conversation, a third in copies of another."""
    long = [("user", f"turn {k}") for k in range(300)]
    found = {7: long, 9000: long[:150] + [("user", "x" * 200_000)]}
    found |= {c: [("user", "hello"), ("assistant", "hi"), ("user", "bye")] for c in range(10_000, 10_100)}
    check(spark, found, parts=1)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, None, "", ""), (2, 3, "user", "b"), (None, 0, "user", "lost")]
    got = T.prefix_trie(spark.createDataFrame([(*r, "x") for r in rows], FIELDS)).collect()
    assert {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs) for r in got} == {(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2), (1, 3, 1, 1)}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], FIELDS)
    assert T.prefix_trie(turns).collect() == []
    (root,) = T.prefix_trie(turns, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_children, root.n_leaves) == (5, 0, 1, 0, 1)
