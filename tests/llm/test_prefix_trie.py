"""The trie of conversation prefixes against a plain version, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from textgraph.llm import prefix_trie

SCHEMA = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>, depth INT"


def plain_trie(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    nodes = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = sum(not any(o[:len(b)] == b and len(o) > len(b) for o in below) for b in below)
        saved = sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b)
        ends = ",".join(map(str, sorted(i for i, size in ids if size == len(node))))
        nodes.append((min(i for i, _ in ids), len(node), min(i for i, _ in members[node[:-1]]) if node else None, len(ids), len(children),
                      leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=repr)


def found(spark, rows, **settings) -> list[tuple]:
    conversations = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)
    return sorted(map(tuple, prefix_trie.prefix_trie(conversations, **settings).collect()), key=repr)


@pytest.mark.parametrize("turns_at_once", [1, 40, 1 << 18])
def test_trie_equals_plain_version(spark, turns_at_once):
    pick = random.Random(turns_at_once)
    turns = [("user", "a"), ("user", "bé漢"), ("assistant", "a"), ("", ""), ("user:", "x"), ("user", ":x")]
    rows = [(pick.randrange(-9_000, 90_000), [pick.choice(turns) for _ in range(pick.choice([0, 1, 2, 3, 5]))]) for _ in range(300)]
    rows += [(100_000 + i, [("user", "the same")] * 4) for i in range(50)] + [(7, [("user", "deep")] * 60)]
    assert found(spark, rows, turns_at_once=turns_at_once) == plain_trie(rows)


def test_odd_conversations(spark):
    rows = [(1, None), (2, []), (3, [None, (None, "a")]), (3, [("", ""), ("", "a")]), (None, [("user", "a")])]
    assert found(spark, rows) == plain_trie([(1, []), (2, []), *[(3, [("", ""), ("", "a")])] * 2])
    assert found(spark, []) == []
    assert found(spark, [(5, None)]) == plain_trie([(5, [])])


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (None, 0, "user", "x"), (2, 1, "b", "y"), (2, 1, "a", "z")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id BIGINT, turn BIGINT, role STRING, text STRING, turns INT")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.turn_arrays(turns).collect()} == {
        1: [("", "a"), ("user", ""), ("user", "c")], 2: [("a", "z"), ("b", "y")]}
