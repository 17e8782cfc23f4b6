"""Joins and counts around users with very many friends."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from textgraph.functions.ids import id_sort_key
from textgraph.operators.graph import recommend_friends, top_candidates, wedges
from textgraph.operators.graph_analytics import backtest_recommendations, two_hop_reach
from textgraph.operators.spread import join_hubs


def test_copies_of_a_table_are_not_broadcast(spark):
    rows = spark.range(9).selectExpr("id AS u", "id AS v")
    plan = join_hubs(rows, spark.range(9).selectExpr("id AS u", "id AS d"), "u", "v")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("hub", [3, 6])
def test_reach_over_hubs(spark, hub):
    pick = random.Random(hub)
    pairs = {(a, b) for a in range(30) for b in range(a) if pick.random() < (0.5 if b < 3 else 0.06)}
    edges = pairs | {(b, a) for a, b in pairs}
    near = {u: {b for a, b in edges if a == u} for u in range(30)}
    expected = {u: len({x for w in near[u] for x in near[w]} - near[u] - {u}) for u in near}
    users = spark.range(30).withColumnRenamed("id", "user_id")
    found = two_hop_reach(spark.createDataFrame(sorted(edges), "u BIGINT, v BIGINT"), users, hub=hub)
    assert {r.user_id: r.reach for r in found.collect()} == expected


def listed_at_random(seed: int, as_text: bool = False) -> list[tuple]:
    """Lists of 40 users, with friends repeated, users listed by themselves and a line that comes twice."""
    pick = random.Random(seed)
    lines = [(n, n % 40, [pick.randrange(40) for _ in range(pick.choice([0, 1, 2, 3, 12, 30]))]) for n in range(45)]
    lines.append(lines[5])
    return [(n, str(u), list(map(str, f))) for n, u, f in lines] if as_text else lines


@pytest.mark.parametrize("long_list", [2, 5])
@pytest.mark.parametrize("as_text", [False, True])
def test_recommendations_over_long_lists(spark, long_list, as_text):
    kind, order = ("STRING", id_sort_key) if as_text else ("BIGINT", lambda c: c)
    adj = spark.createDataFrame(listed_at_random(long_list, as_text), f"line_id BIGINT, user_id {kind}, friends ARRAY<{kind}>")
    paired, spared = ({r.user_id: r.recommendations for r in recommend_friends(adj, 4, order=order, long_list=n).collect()} for n in (99, long_list))
    assert spared == paired and len(paired) == 40


def test_no_pairs_are_formed_within_a_long_list(spark):
    # 30,000 friends of one user are 450 million pairs.
    adj = spark.range(1).selectExpr("id AS line_id", "id AS user_id", "sequence(1L, 30000L) AS friends")
    found = top_candidates(adj, 3).where("user_id IN (1, 2, 30000)").collect()
    assert sorted((r.user_id, r.rank, r.candidate, r.mutual) for r in found) == [
        (1, 1, 2, 1), (1, 2, 3, 1), (1, 3, 4, 1), (2, 1, 1, 1), (2, 2, 3, 1), (2, 3, 4, 1), (30000, 1, 1, 1), (30000, 2, 2, 1), (30000, 3, 3, 1)]


def test_backtest_over_long_lists(spark):
    pick = random.Random(4)
    pairs = {(a, b) for a in range(60) for b in range(a) if pick.random() < (0.6 if b < 3 else 0.05)}
    edges = spark.createDataFrame(sorted(pairs | {(b, a) for a, b in pairs}), "u BIGINT, v BIGINT")
    paired, spared = (sorted(map(tuple, backtest_recommendations(edges, 5, long_list=n).collect())) for n in (99, 6))
    assert spared == paired and paired[-1][2] > 0


def test_wedges_of_repeated_friends_and_lists(spark):
    lines = listed_at_random(3)
    expected = Counter((min(a, b), max(a, b), u) for _, u, friends in lines for a, b in combinations(friends, 2))
    found = wedges(spark.createDataFrame(lines, "line_id BIGINT, user_id BIGINT, friends ARRAY<BIGINT>"), block=4).collect()
    assert {(r.a, r.b, r.via): r.n for r in found} == expected and len(found) == len(expected)


def test_wedges_are_not_shuffled(spark):
    adj = spark.range(1).selectExpr("id AS line_id", "id AS user_id", "sequence(1L, 9L) AS friends")
    plan = wedges(adj)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Union")
