"""Degrees of separation against breadth-first search."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from textgraph.operators.graph import all_users
from textgraph.operators.graph_analytics import degrees_of_separation, undirected_edges
from textgraph.sources.adjacency import parse_adjacency
from textgraph.sources.tables import load_table
from tests.conftest import folder


def pairs_within(edges: set[tuple[int, int]], steps: int) -> list[int]:
    near, found = defaultdict(set), Counter()
    for u, v in edges:
        near[u].add(v)
    for start in near:
        seen, border = {start}, {start}
        for step in range(1, steps + 1):
            border = {v for u in border for v in near[u]} - seen
            seen |= border
            found[step] += len(border)
    return [sum(found[s] for s in range(1, step + 1)) // 2 for step in range(1, steps + 1)]


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01"])
def test_separation_is_close_to_exact(spark, data_root, which):
    adj = parse_adjacency(load_table(spark, folder(data_root, which), "friend_lines"))
    edges, users = undirected_edges(adj).checkpoint(), all_users(adj)
    exact = pairs_within({tuple(r) for r in edges.collect()}, 6)
    found = degrees_of_separation(edges, users).orderBy("steps").collect()
    n = users.count()
    assert [r.steps for r in found] == [1, 2, 3, 4, 5, 6]
    assert found[0].pairs == exact[0]
    assert all(abs(r.pairs - e) <= 0.1 * e for r, e in zip(found, exact))
    assert all(r.share == r.pairs / (n * (n - 1) / 2) for r in found)
    assert [r.pairs for r in found] == sorted(r.pairs for r in found)


def test_users_without_friendships(spark):
    edges = spark.createDataFrame([], "u BIGINT, v BIGINT")
    users = spark.range(3).withColumnRenamed("id", "user_id")
    assert [tuple(r)[1:] for r in degrees_of_separation(edges, users).collect()] == [(0.0, 0.0)] * 6
    assert [tuple(r)[1:] for r in degrees_of_separation(edges, users.limit(1)).collect()] == [(0.0, None)] * 6
