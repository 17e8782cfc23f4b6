"""Inputs that tables rarely hold, with expected values written by hand."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from textgraph.operators.graph import graph_profile, recommend_friends
from textgraph.operators.graph_analytics import connected_components, triangle_counts
from textgraph.operators.quantiles import exact_quantiles, ranked_values
from textgraph.operators.spread import MOST_BLOCKS, list_pairs, list_tiles
from textgraph.operators.text import approx_top_words
from textgraph.plans.friends import recommend_job
from textgraph.sources.adjacency import parse_adjacency, parse_adjacency_text_ids
from textgraph.sources.pairs import parse_pair_counts, parse_pair_evidence, read_pair_counts
from textgraph.sources.runs import read_runs
from textgraph.streaming.windows import counted_rows


def _lines(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, line STRING")


def test_pair_keys_need_two_valid_ids(spark):
    lines = _lines(spark, "5,n/a\t7", "x,6\t7", "1, 5\t7", "1,2\r\t7", "4,3\t7")
    evidence = {(r.a, r.b) for r in parse_pair_evidence(lines).collect()}
    assert evidence == {(1, 5), (1, 2), (3, 4)}  # items are stripped in evidence lines
    counts = {(r.a, r.b) for r in parse_pair_counts(lines).collect()}
    assert counts == {(3, 4)}  # and taken as they are in count lines


def test_text_ids_after_an_empty_item(spark):
    row = parse_adjacency_text_ids(_lines(spark, "7\t,a,b, ,c ")).first()
    assert (row.user_id, row.friends) == ("7", ["a", "b", "c"])


def test_text_id_job_with_cohort(spark, tmp_path):
    (tmp_path / "lists.txt").write_text("007\ty\ny\t007,x\nx\ty\n")
    recommend_job(spark, str(tmp_path / "lists.txt"), str(tmp_path / "out"), ["007", "x", "z"], id_type="string")
    assert (tmp_path / "out" / "cohort_report.txt").read_text().splitlines() == [
        "User 007: x", "User x: 007", "User z: No recommendations found"]


def test_last_line_wins_over_twelve_inputs(spark, tmp_path):
    for i in range(12):
        (tmp_path / f"shard{i}").mkdir()
        (tmp_path / f"shard{i}" / "part 0").write_text(f"1,2\t{i + 1}\n")
    read = read_pair_counts(spark, [str(tmp_path / f"shard{i}") for i in range(12)])
    assert read.agg(F.max_by("mutual", "line_id")).first()[0] == 12


def test_run_files_with_spaces_in_their_names(spark, tmp_path):
    (tmp_path / "my runs.json").write_text('[{"run_id": 1, "method": "spark"}, {"run_id": 2, "method": "linux"}]')
    (tmp_path / "more runs.json").write_text('{"run_id": 3, "method": "spark"}\n')
    assert sorted(r.run_id for r in read_runs(spark, str(tmp_path)).collect()) == [1, 2, 3]


def test_frequent_word_in_one_long_line(spark):
    lines = spark.createDataFrame([(0, "hot " * 40_000)] + [(i, f"word{i} filler") for i in range(1, 500)], "line_id INT, text STRING")
    top = approx_top_words(lines, 2).collect()
    assert [(r.word, r.estimated_count) for r in top] == [("hot", 40_000), ("filler", 499)]


def test_profile_of_a_long_list(spark):
    lines = _lines(spark, "1\t" + ",".join(["2"] * 50_000))
    adj = parse_adjacency(lines).withColumn("friends", F.col("friends"))
    entries = adj.select(F.sum(F.size("friends").cast("bigint") * (F.size("friends").cast("bigint") + 1) / 2)).first()[0]
    assert entries == 1_250_025_000
    assert graph_profile(_lines(spark, "1\t2,3"), parse_adjacency(_lines(spark, "1\t2,3"))).first().evidence_rows == 3


def test_tiles_of_a_hub_are_few_and_complete(spark):
    lists = spark.range(1).select("id", F.sequence(F.lit(1), F.lit(1_000)).alias("xs"))
    assert list_tiles(lists, "xs", ["id"], ["id"], block=2).count() <= MOST_BLOCKS * (MOST_BLOCKS + 1) // 2
    pairs = list_pairs(lists, "xs", ["id"], ["id"], block=2)
    assert pairs.where("x < y").distinct().count() == pairs.count() == 1_000 * 999 // 2


def test_star_graph(spark):
    edges = spark.range(1, 300).select(F.lit(0).cast("bigint").alias("u"), F.col("id").alias("v"))
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    users = spark.range(0, 301).select(F.col("id").alias("user_id"))
    found = {(r.component, r.size) for r in connected_components(both, users).collect()}
    assert found == {(0, 300), (300, 1)}
    assert triangle_counts(both, users).agg(F.sum("triangles")).first()[0] == 0


def test_repeated_value_is_one_row(spark):
    times = spark.range(100_000).select(F.lit("m").alias("g"), F.when(F.col("id") < 99_999, 2.0).otherwise(9.0).alias("t"))
    assert sorted(map(tuple, ranked_values(times, ["g"], "t").collect())) == [
        ("m", 2.0, 0, 99_998, 100_000), ("m", 9.0, 99_999, 99_999, 100_000)]
    assert exact_quantiles(times, ["g"], "t", {"mid": 0.5, "top": 1.0}).first()[1:] == (100_000, 2.0, 9.0)


def test_hours_are_utc_in_any_time_zone(spark):
    at = datetime.datetime(2024, 5, 1, 10, 20, tzinfo=datetime.timezone.utc)
    rows = spark.createDataFrame([(1, "spark", 1.0, True, at, at)], "run_id INT, method STRING, execution_time_seconds DOUBLE, "
                                 "success BOOLEAN, started_at TIMESTAMP, recorded_at TIMESTAMP")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert counted_rows(rows).select(F.unix_seconds("window_start")).first()[0] == int(at.timestamp()) - 20 * 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_recommendations_of_a_small_graph(spark):
    adj = parse_adjacency(_lines(spark, "1\t2,3", "2\t1,4", "3\t1,4", "4\t2,3"))
    assert {r.user_id: r.recommendations for r in recommend_friends(adj).collect()} == {1: [4], 2: [3], 3: [2], 4: [1]}
