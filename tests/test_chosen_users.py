"""Recommendations for a few chosen users."""

from __future__ import annotations

import random

from textgraph.operators.graph import candidate_scores, rank_candidates, recommend_friends, top_candidates

ADJ = "line_id BIGINT, user_id BIGINT, friends ARRAY<BIGINT>"


def test_chosen_users_get_what_they_get_among_all(spark):
    pick = random.Random(5)
    lists = [(i, pick.randrange(12), [pick.randrange(12) for _ in range(pick.randrange(5))]) for i in range(14)]
    adj = spark.createDataFrame(lists + lists[:3], ADJ)  # some lists come twice, with repeated friends and owners in them
    chosen = spark.createDataFrame([(u,) for u in (0, 3, 3, 7, 99)], "user_id BIGINT")
    everyone = rank_candidates(candidate_scores(adj), 10).where("user_id IN (0, 3, 7)")
    assert everyone.count() > 5
    assert sorted(map(tuple, top_candidates(adj, only=chosen).collect())) == sorted(map(tuple, everyone.collect()))


def test_a_long_list_is_not_paired_with_itself(spark):
    adj = spark.sql("SELECT 1L AS line_id, -1L AS user_id, sequence(0L, 99999L) AS friends")  # five billion pairs
    chosen = spark.createDataFrame([(4,), (-5,)], "user_id BIGINT")
    found = {r.user_id: r.recommendations for r in recommend_friends(adj, 3, only=chosen).collect()}
    assert found == {4: [0, 1, 2], -5: []}
