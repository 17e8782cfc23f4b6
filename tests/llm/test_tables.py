"""Sharding, neighbour search and host trust against brute-force versions, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from textgraph.llm import hosts, neighbours, sharding


def least_capacity(sizes: list[int], shards: int) -> int:
    best = [sum(sizes[:i]) for i in range(len(sizes) + 1)]  # of the first i sizes in one shard
    for _ in range(shards - 1):
        best = [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(len(sizes) + 1)]
    return best[-1]


def test_cuts_keep_the_smallest_capacity(spark):
    pick = random.Random(2)
    for shards in (1, 3, 7):
        sizes = [pick.choice([1, 5, 9, 40, 200]) for _ in range(25)]
        row = spark.createDataFrame([(sizes,)], "sizes ARRAY<BIGINT>")
        capacity = row.select(sharding.smallest_capacity(F.col("sizes"), shards)).first()[0]
        assert capacity == least_capacity(sizes, shards)
        latest = row.select(sharding.latest_fill(F.col("sizes"), capacity, shards)).first()[0]
        starts = row.select(sharding.even_cuts(F.col("sizes"), sum(sizes), capacity, latest, shards)).first()[0]
        assert len(starts) <= shards
        assert max(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)])) <= capacity


def test_shards_hold_equal_texts_together(spark):
    rows = [(i, f"text {i} " + "x" * (i % 50)) for i in range(2_000)] + [(9_000 + i, "the same " * 9) for i in range(500)]
    rows += [(1, None), (1, None), (None, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id BIGINT, text STRING, shard INT")
    placed = sharding.shard_by_bytes(docs, 10).collect()
    assert Counter((r.doc_id, r.size) for r in placed) == Counter((i, len(t or "") + 16) for i, t in rows)
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    others = sorted(sizes.values())[:-1]  # the copies fill one shard
    assert len(sizes) == 10 and others[-1] - others[0] < 0.05 * others[-1]
    assert sharding.shard_by_bytes(docs.limit(0), 10).count() == 0


def test_neighbours_of_many_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(1_500)] + [(5_000 + i, [1.0] * 16) for i in range(300)]
    odd = [(9_000, None), (9_001, [0.0] * 16), (9_002, [float("nan")] * 16), (9_003, [None] * 16), (9_004, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:3]], "vec_id BIGINT, embedding ARRAY<DOUBLE>, rank INT")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = []
    for query in (i for i, _ in rows if i % 50 == 0):
        distance = np.sqrt(((points - points[ids == query][0]) ** 2).sum(1))
        true = sorted((d, i) for d, i in zip(distance.tolist(), ids.tolist()) if i != query)[:10]
        assert len(found[query]) == 10 and found[query] == sorted(found[query])
        hits.append(len({i for _, i in true} & {i for _, i in found[query]}) / 10)
    assert np.mean(hits) >= 0.9
    assert found[5_000] == [(0.0, 5_001 + i) for i in range(10)]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_neighbour_tasks_are_bounded_when_all_rows_ask(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(1_200)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    ask = lambda: sorted(map(tuple, neighbours.nearest_neighbours(vectors, F.lit(True), k=3, pivots=4, probes=4, reach=16).collect()))
    whole, orders = ask(), neighbours.orders

    def bounded(points, pivots):
        assert len(points) <= 300
        return orders(points, pivots)

    monkeypatch.setattr(neighbours, "orders", bounded)
    monkeypatch.setattr(neighbours, "FILE_PART", 200)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 200, raising=False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        assert ask() == whole and len(whole) == 3_600
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_clustered_vectors_are_found_in_a_small_part_of_the_table(spark, monkeypatch):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(100, 32))[rng.integers(0, 100, 6_000)] + rng.normal(size=(6_000, 32)) * 0.3
    pivots, sample = points[:128], points[:3_000]
    probes, reach = neighbours.measured_settings(sample, pivots, 32, 10, 0.96)
    order = neighbours.orders(points, pivots)
    places = np.argsort(order, axis=1).astype(np.int16).T.copy()
    read = [places[order[:, 0], i] < probes for i in range(0, 6_000, 100)]
    compared = [r & (neighbours.footrules(places, order[i, :32]) <= reach) for i, r in zip(range(0, 6_000, 100), read)]
    assert np.mean(read) < 0.2 and np.mean(compared) < 0.05

    monkeypatch.setattr(neighbours, "SAMPLE", 3_000)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).collect():
        found[r.query_id].add(r.vec_id)
    true = {i: set(np.argsort(((points - points[i]) ** 2).sum(1))[1:11].tolist()) for i in range(0, 6_000, 100)}
    assert np.mean([len(true[i] & found[i]) / 10 for i in true]) >= 0.9


def test_verdicts_of_pages(spark):
    link = '<a href="http://{}/x">'
    rows = [(1, "http://Good.org/a?b", link.format("friend.net")), (2, "https://friend.net", None), (3, "x://a.com/bad/1", ""),
            (4, "http://shady.net/p#q", link.format("a.com") * 2), (5, None, None), (6, "no url", ""), (6, "no url", ""),
            (7, "http://far.net/", None), (8, "http://good.org/ads/1", None)]
    pages = spark.createDataFrame([(*r, "r") for r in rows], "page_id INT, url STRING, html STRING, rule STRING")
    rules = [hosts.UrlRule("org", "/", True), hosts.UrlRule("good.org", "/ads", False), hosts.UrlRule("a.com", "/bad", False)]
    found = Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in hosts.judge_pages(pages, rules).collect())
    assert found == Counter([
        (1, "good.org", "/a", "org/", "allow"), (2, "friend.net", "", None, "allow"), (3, "a.com", "/bad/1", "a.com/bad", "block"),
        (4, "shady.net", "/p", None, "block"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (6, "", "", None, "allow"),
        (7, "far.net", "/", None, "allow"), (8, "good.org", "/ads/1", "good.org/ads", "block")])
    assert hosts.judge_pages(pages.limit(0), rules).count() == 0


def test_links_to_a_port_reach_its_pages(spark):
    rows = [(1, "http://bad.com/", ""), (2, "http://odd.net:8080/", '<a href="http://bad.com/">'), (3, "http://odd.net/", ""),
            (4, "http://good.com/", '<a href="//friend.net:81/a">')]
    pages = spark.createDataFrame(rows, "page_id INT, url STRING, html STRING")
    assert {(r.source, r.target) for r in hosts.host_links(pages).collect()} == {("odd.net:8080", "bad.com"), ("good.com", "friend.net:81")}
    verdicts = {r.page_id: r.verdict for r in hosts.judge_pages(pages, [hosts.UrlRule("bad.com", "/", False)]).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_trust_equals_matrix_iteration(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3)]
    links = spark.createDataFrame(edges, "source STRING, target STRING, weight BIGINT")
    seeds = spark.createDataFrame([("a", 3, 0), ("b", 1, 2)], "host STRING, good BIGINT, bad BIGINT")
    found = {r.host: (r.trust, r.distrust) for r in hosts.spread_trust(links, seeds, rounds=6).collect()}

    def walk(matrix: np.ndarray, start: np.ndarray) -> np.ndarray:
        rank = start
        for _ in range(6):
            rank = 0.15 * start + 0.85 * rank @ (matrix / matrix.sum(1, keepdims=True))
        return rank

    weights = np.array([[0, 2, 1], [0, 0, 1], [3, 0, 0]], float)
    trust, distrust = walk(weights, np.array([0.75, 0.25, 0])), walk(weights.T, np.array([0, 1.0, 0]))
    for i, host in enumerate("abc"):
        assert np.allclose(found[host], (trust[i], distrust[i]))
