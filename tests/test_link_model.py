"""The model of who becomes friends: its features by hand, and its promises on hidden friendships."""

from __future__ import annotations

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from textgraph.operators.graph_analytics import backtest_recommendations, hidden_friendship, undirected_edges
from textgraph.operators.link_model import count_hits, near_and_far_pairs, pair_features, rank_open_pairs, recommend_likely_friends
from textgraph.plans.friends import recommendation_model
from textgraph.sources.adjacency import parse_adjacency
from textgraph.sources.tables import load_table
from tests.conftest import folder

EDGES = "u BIGINT, v BIGINT"


def both_ways(pairs):
    return [e for u, v in pairs for e in ((u, v), (v, u))]


def test_features_equal_a_plain_count(spark):
    pick = random.Random(5)
    linked = {p for p in combinations(range(30), 2) if pick.random() < 0.2}
    near = {u: {a + b - u for a, b in linked if u in (a, b)} for u in range(30)}
    expected = {}
    for a, b in combinations(range(30), 2):
        via, own = near[a] & near[b], (a, b) in linked
        if via:
            expected[a, b] = (own, len(via), math.log(len(via)), math.log(sum(1 / math.log1p(len(near[z])) for z in via)),
                              math.log(sum(1 / len(near[z]) for z in via)), math.log((len(near[a]) - own) * (len(near[b]) - own)))
    got = {(r.a, r.b): r[2:] for r in pair_features(spark.createDataFrame(both_ways(linked), EDGES), block=4).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(x, y, abs_tol=1e-9) for p in got for x, y in zip(got[p], expected[p]))


def test_pairs_who_share_only_hubs_are_ranked_without_forming_them(spark):
    pick = random.Random(7)
    linked = {tuple(sorted(pick.sample(range(6, 240), 2))) for _ in range(420)}
    linked |= {(hub, x) for hub in range(6) for x in range(hub + 1, 240) if pick.random() < (0.5, 0.3, 0.2, 0.2, 0.15, 0.15)[hub]}
    edges = spark.createDataFrame(both_ways(linked), EDGES)
    pairs = pair_features(edges).cache()
    near, far = near_and_far_pairs(edges, block=16, long_list=20)
    assert near.count() < pairs.count() / 2
    sharing = near.where("over_hubs IS NOT NULL").count()
    assert near.count() - sharing + far.kinds.agg(F.sum("n")).first()[0] == pairs.count()

    def rows(ranked):
        return {(r.user_id, r["rank"]): (r.candidate, r.score) for r in ranked.collect()}

    assert rows(rank_open_pairs(near, F.col("mutual"), far=far)) == rows(rank_open_pairs(pairs, F.col("mutual")))
    found, expected = (rows(recommend_likely_friends(p, 0.1, far=f)) for p, f in ((near, far), (pairs, None)))
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[r][1], expected[r][1], rel_tol=1e-6) for r in found)
    assert sum(found[r][0] == expected[r][0] for r in found) > 0.99 * len(found)  # scores may tie but for rounding


def test_graphs_with_nothing_to_learn_from(spark):
    def recommended(pairs):
        features = pair_features(spark.createDataFrame(both_ways(pairs), EDGES))
        return sorted(tuple(r) for r in recommend_likely_friends(features, 0.1).collect())

    assert recommended([]) == []
    assert recommended([(1, 2), (2, 3), (1, 3)]) == []  # everyone is a friend already
    assert recommended([(1, 2), (2, 3)]) == [(1, 1, 3, 0.0), (3, 1, 1, 0.0)]  # no friends share a friend


def test_finds_more_hidden_friendships_than_mutual_friends_and_states_their_share(spark, data_root):
    path = folder(data_root, "sf0.1")
    edges = undirected_edges(parse_adjacency(load_table(spark, path, "friend_lines"))).checkpoint()
    hidden = edges.where(hidden_friendship())
    found = recommendation_model(spark, path)
    best = backtest_recommendations(edges).where("k = 10").first()
    assert found.count() == best.recommended
    assert count_hits(found, hidden) >= best.hits
    sought = hidden.select(F.col("u").alias("user_id"), F.col("v").alias("candidate"), F.lit(1).alias("hit"))
    rows = sorted(((r.score, r.hit or 0) for r in found.join(sought, ["user_id", "candidate"], "left").collect()), reverse=True)
    for half in (rows[:len(rows) // 2], rows[len(rows) // 2:]):
        share = sum(hit for _, hit in half) / len(half)
        assert abs(sum(score for score, _ in half) / len(half) - share) <= 0.15 * share
