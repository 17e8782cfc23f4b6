"""Core numbers against plain peeling."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from textgraph.operators import cores
from textgraph.operators.cores import core_numbers
from textgraph.operators.graph import all_users
from textgraph.operators.graph_analytics import undirected_edges
from textgraph.sources.adjacency import parse_adjacency
from textgraph.sources.tables import load_table
from tests.conftest import folder


def peeled(edges, users):
    """Remove the user with the fewest friends left, again and again."""
    near = defaultdict(set)
    for u, v in edges:
        near[u].add(v)
    rows = {(u, len(near[u])): 0 for u in users}
    left, core = {u: set(near[u]) for u in users}, 0
    while left:
        u = min(left, key=lambda x: len(left[x]))
        core = max(core, len(left[u]))
        rows[u, len(near[u])] = core
        for v in left.pop(u):
            left[v].discard(u)
    return sorted((u, degree, k) for (u, degree), k in rows.items())


def test_random_graphs_a_long_chain_and_loners(spark):
    pick = random.Random(3)
    pairs = [(a, b) for a, b in combinations(range(40), 2) if pick.random() < 0.25]  # a dense circle
    pairs += [(0, n) for n in range(100, 160)]  # a hub of people without other friends
    pairs += [(n, n + 1) for n in range(200, 212)] + [(200, 212)]
    edges = [e for u, v in pairs for e in ((u, v), (v, u))]
    users = spark.range(220).withColumnRenamed("id", "user_id")
    found = core_numbers(spark.createDataFrame(edges, "u BIGINT, v BIGINT"), users)
    assert sorted(map(tuple, found.collect())) == peeled(edges, range(220))
    none = core_numbers(spark.createDataFrame([], "u BIGINT, v BIGINT"), spark.range(1).withColumnRenamed("id", "user_id"))
    assert [tuple(r) for r in none.collect()] == [(0, 0, 0)]


def test_the_friend_lists(spark, data_root):
    adj = parse_adjacency(load_table(spark, folder(data_root, "sf0.001"), "friend_lines"))
    edges, users = undirected_edges(adj).checkpoint(), all_users(adj)
    expected = peeled([tuple(r) for r in edges.collect()], [r.user_id for r in users.collect()])
    assert sorted(map(tuple, core_numbers(edges, users).collect())) == expected


def test_when_nothing_is_few_enough_to_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cores, "FEW", 0)
    edges = [e for n in range(6) for e in ((n, n + 1), (n + 1, n))] + [(0, 2), (2, 0)]
    found = core_numbers(spark.createDataFrame(edges, "u BIGINT, v BIGINT"), spark.range(8).withColumnRenamed("id", "user_id"))
    assert sorted(map(tuple, found.collect())) == peeled(edges, range(8))
