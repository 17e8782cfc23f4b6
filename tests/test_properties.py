"""Seeded random graphs: recommendations match a plain model whatever the tiling and partitioning."""

from __future__ import annotations

import random

import pytest

from textgraph.operators import graph as G
from textgraph.sources.adjacency import parse_adjacency
from tests.plain_models import parse_line, recommend


def _random_lines(seed: int) -> list[str]:
    rng = random.Random(seed)
    n = rng.randint(3, 25)
    lines = []
    for u in range(n):
        k = rng.randint(0, min(n, 12))
        friends = [rng.randrange(n + 3) for _ in range(k)]
        if rng.random() < 0.2 and friends:
            friends.append(friends[0])
        if rng.random() < 0.1:
            friends.append(u)
        lines.append(f"{u}\t" + ",".join(str(f) for f in friends))
    if rng.random() < 0.5:
        lines.append(lines[rng.randrange(len(lines))])
    return lines


@pytest.mark.parametrize("seed", range(6))
def test_random_graphs_match_model(spark, seed):
    lines = _random_lines(seed)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id BIGINT, line STRING")
    rows = [r for r in (parse_line(s) for s in lines) if r]
    expected = recommend(rows)
    listed = {}
    for u, fr in rows:
        for f in fr:
            listed.setdefault(u, set()).add(f)
            listed.setdefault(f, set()).add(u)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for block, parts in [(1, "3"), (2, "7"), (256, "4")]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = {r.user_id: r.recommendations for r in
                   G.recommend_friends(parse_adjacency(df), 10, block=block).collect()}
            assert got == expected, (block, parts)
            for u, recs in got.items():
                assert len(recs) <= 10
                assert not (set(recs) - {u}) & listed.get(u, set())
                # A user is its own candidate only through a repeated entry in some list.
                if u in recs:
                    assert any(fr.count(u) >= 2 for _, fr in rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
