"""Hand-derived fixtures: tokenizers, adjacency parsing, ranking and the top-k cut."""

from __future__ import annotations

from pyspark.sql import functions as F

from textgraph.functions.ids import hash_bucket, id_sort_key
from textgraph.functions.text import UNICODE_WS_CHARS, is_blank, strip_ws
from textgraph.operators import graph as G
from textgraph.operators import graph_analytics as GA
from textgraph.operators import shards as S
from textgraph.operators.text import word_count
from textgraph.sources.adjacency import parse_adjacency, parse_adjacency_text_ids
from textgraph.sources.pairs import parse_pair_counts, parse_scored_lists


def _lines(spark, texts, col="line"):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], f"line_id BIGINT, {col} STRING")


def test_whitespace_matches_python(spark):
    assert sorted(UNICODE_WS_CHARS) == [chr(i) for i in range(0x110000) if chr(i).isspace()]
    probes = ["", " ", "​", "a", "　x ", "\x1f", "\x85 a \xa0"]
    df = spark.createDataFrame([(p,) for p in probes], "t STRING")
    got = df.select("t", strip_ws("t").alias("s"), is_blank("t").alias("b")).collect()
    for r in got:
        assert r.s == r.t.strip()
        assert r.b == (r.t.strip() == "")


def test_tokenizer_modes(spark):
    text = "the cat  The cat.\n\na\tb c\xa0d the\n"
    df = spark.createDataFrame([(line,) for line in text.split("\n")[:-1]], "text STRING")
    common = {"the": 2, "The": 1, "cat": 1, "cat.": 1}
    expected = {
        "unicode": {**common, "a": 1, "b": 1, "c": 1, "d": 1},
        "ascii": {**common, "a": 1, "b": 1, "c\xa0d": 1},
        "space": {**common, "a\tb": 1, "c\xa0d": 1, "": 2},
    }
    for mode, exp in expected.items():
        got = {r.word: r["count"] for r in word_count(df, "text", mode).collect()}
        assert got == exp, mode


def test_tokenizer_odd_characters(spark):
    # Made-up lines with every separator class the tokenizers must tell apart.
    texts = ["a​b c", "x　y z", "p\x0cq\rr", " lead trail ", "", " "]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    for mode, split in [("unicode", lambda t: t.split()),
                        ("ascii", lambda t: [w for w in __import__("re").split("[ \t\n\r\f]+", t) if w]),
                        ("space", lambda t: t.split(" "))]:
        exp = {}
        for t in texts:
            for w in split(t):
                exp[w] = exp.get(w, 0) + 1
        got = {r.word: r["count"] for r in word_count(df, "text", mode).collect()}
        assert got == exp, mode


def test_dirty_adjacency(spark):
    # Deliberately malformed friend-list lines, made up for this test.
    lines = _lines(spark, ["1\t2,2,3", " 4 \t 5 , ,6 ", "", "7\t", "8\t9\t10", "5\t6"])
    adj = parse_adjacency(lines)
    rows = {r.user_id: r.friends for r in adj.collect()}
    assert rows == {1: [2, 2, 3], 4: [5, 6], 7: [], 8: [], 5: [6]}
    recs = {r.user_id: r.recommendations for r in G.recommend_friends(adj).collect()}
    assert sorted(recs) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert recs[2] == [3, 2] and recs[3] == [2]
    assert all(recs[u] == [] for u in [1, 4, 5, 6, 7, 8])


def test_ranking_numeric_ties(spark):
    # A small friend graph made up for this test.
    lines = _lines(spark, ["1\t2,3,4", "2\t1,3,9,10", "3\t1,2,9", "4\t1,10", "7\t", "9\t2,3", "10\t2,4"])
    adj = parse_adjacency(lines)
    recs = {r.user_id: r.recommendations for r in G.recommend_friends(adj).collect()}
    assert recs == {1: [9, 10], 2: [4], 3: [4, 10], 4: [2, 3], 7: [], 9: [1, 10], 10: [1, 3, 9]}
    markers = G.pair_evidence(adj).where("is_friend").count()
    wedges = G.pair_evidence(adj).where("NOT is_friend").count()
    assert (markers, wedges) == (16, 15)


def test_top_ten_cut_on_a_star(spark):
    rows = ["0\t" + ",".join(str(i) for i in range(1, 13))] + [f"{i}\t0" for i in range(1, 13)]
    recs = {r.user_id: r.recommendations for r in G.recommend_friends(parse_adjacency(_lines(spark, rows))).collect()}
    assert recs[0] == []
    assert recs[1] == list(range(2, 12))
    assert recs[11] == list(range(1, 11)) and recs[12] == list(range(1, 11))


def test_hub_tiling_matches_small_blocks(spark):
    # A made-up hub listing 40 friends, cut into blocks of 3, must give the same wedges.
    rows = ["100\t" + ",".join(str(i) for i in range(1, 41)), "1\t2,3", "2\t1"]
    adj = parse_adjacency(_lines(spark, rows))
    small = sorted(tuple(r) for r in G.wedges(adj, block=3).collect())
    large = sorted(tuple(r) for r in G.wedges(adj, block=256).collect())
    assert small == large and sum(r[3] for r in small) == 40 * 39 // 2 + 1


def test_worked_example_with_text_ids(spark):
    adj = parse_adjacency_text_ids(_lines(spark, ["A\tB,C,D"]))
    ev = sorted((r.a, r.b, r.is_friend) for r in G.pair_evidence(adj).collect())
    assert ev == [("A", "B", True), ("A", "C", True), ("A", "D", True),
                  ("B", "C", False), ("B", "D", False), ("C", "D", False)]


def test_text_id_order(spark):
    ids = ["10", "9", "007", "7", "#", "n/a", "", "0"]
    df = spark.createDataFrame([(i,) for i in ids], "c STRING")
    got = [r.c for r in df.orderBy(id_sort_key("c")).collect()]
    assert got == ["0", "007", "7", "9", "10", "", "#", "n/a"]


def test_hash_buckets(spark):
    keys = {"2,4": 0, "10,3": 0, "1,9": 4, "1,10": 4, "10,9": 4, "3,4": 5}
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    assert {r.k: r.b for r in df.select("k", hash_bucket("k", 6).alias("b")).collect()} == keys


def test_pair_counts_and_scored_lists(spark):
    # Deliberately malformed pair-count and scored-list lines, made up for this test.
    pc = parse_pair_counts(_lines(spark, ["1,2\t3", "2,1\t5", "1,3\t0", "1,4\tx", "1,2,3\t4", "junk"]))
    assert [tuple(r) for r in S.latest_pair_counts(pc).collect()] == [(1, 2, 5)]
    sl = parse_scored_lists(_lines(spark, ["1\t2:3,4:1,bad,5:,6:x", "1\t2:2"]))
    assert [tuple(r) for r in S.merge_scored_lists(sl).collect()] == [(1, [2, 4])]


def test_components_and_triangles(spark):
    lines = _lines(spark, ["1\t2,3", "2\t3", "4\t5", "6\t", "7\t7"])
    adj = parse_adjacency(lines)
    edges, users = GA.undirected_edges(adj), G.all_users(adj)
    comp = {r.user_id: (r.component, r.size) for r in GA.connected_components(edges, users).collect()}
    assert comp == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 1)}
    tri = {r.user_id: (r.degree, r.triangles) for r in GA.triangle_counts(edges, users, block=1).collect()}
    assert tri == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 0), 5: (1, 0), 6: (0, 0), 7: (0, 0)}
    reach = {r.user_id: r.reach for r in GA.two_hop_reach(edges, users, block=1).collect()}
    assert reach == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0}


def test_chain_components_converge(spark):
    n = 60
    rows = [f"{i}\t{i + 1}" for i in range(1, n)]
    adj = parse_adjacency(_lines(spark, rows))
    comp = GA.connected_components(GA.undirected_edges(adj), G.all_users(adj))
    assert {(r.component, r.size) for r in comp.collect()} == {(1, n)}


def test_exclude_merge_and_order(spark):
    pairs = spark.createDataFrame([(1, 2, 3), (1, 3, 1), (2, 3, 2)], "a BIGINT, b BIGINT, mutual BIGINT")
    fr = spark.createDataFrame([(1, 3)], "a BIGINT, b BIGINT")
    assert sorted(tuple(r) for r in G.exclude_friends(pairs, fr).collect()) == [(1, 2, 3), (2, 3, 2)]
    s1 = spark.createDataFrame([(1, 2, 3), (1, 4, 1)], "user_id BIGINT, candidate BIGINT, mutual BIGINT")
    s2 = spark.createDataFrame([(1, 2, 2)], "user_id BIGINT, candidate BIGINT, mutual BIGINT")
    assert sorted(tuple(r) for r in G.merge_scores(s1, s2).collect()) == [(1, 2, 5), (1, 4, 1)]
    ids = spark.createDataFrame([("10",), ("9",), ("x",), ("007",)], "user_id STRING")
    assert [r.user_id for r in G.order_by_id(ids).collect()] == ["007", "9", "10", "x"]


def test_keep_where(spark):
    from textgraph.operators.spread import keep_where
    df = spark.createDataFrame([(i, f"t{i}", None if i % 3 else i) for i in range(50)],
                               "line_id BIGINT, text STRING, n BIGINT").coalesce(1)
    kept = keep_where(df, F.col("line_id") % 2 == 0)
    assert sorted(r.line_id for r in kept.collect()) == list(range(0, 50, 2))
