"""Queries on a few made-up rows, with expected results written by hand."""

from __future__ import annotations

import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textgraph.operators import cohort, graph_analytics, quality, runs, shards, text
from textgraph.sources.pairs import parse_pair_counts
from textgraph.streaming import windows

RECORDS = ("run_id BIGINT, dataset STRING, method STRING, iteration INT, execution_time_seconds DOUBLE, "
           "success BOOLEAN, started_at TIMESTAMP, recorded_at TIMESTAMP")


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime.datetime:
    return datetime.datetime(2026, 2, day, hour, minute, second, tzinfo=datetime.timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_shared_vocabulary(spark):
    lines = spark.createDataFrame([("a", "x y y"), ("a", "z"), ("b", "y z w"), ("c", "v")], "dataset STRING, text STRING")
    assert rows(text.vocabulary_overlap(lines)) == [("a", "b", 2, 0.5)]


def test_distinctive_words(spark):
    lines = spark.createDataFrame([("a", "all x x y"), ("b", "all y"), ("c", "all"), ("d", " ")], "dataset STRING, text STRING")
    got = rows(text.distinctive_words(text.word_count(lines, by=["dataset"]), 2))
    assert got == [("a", 1, "x", 2, 1, 2.197225), ("a", 2, "y", 1, 2, 0.405465), ("b", 1, "y", 1, 2, 0.405465)]
    assert rows(text.output_sizes(lines)) == [("a", 3, 4, 14), ("b", 2, 2, 10), ("c", 1, 1, 6), ("d", 0, 0, 0)]


def test_issues_of_run_records(spark):
    good = (1, "d", "spark", 1, 2.0, True, at(2, 9), at(2, 9, 30))
    records = spark.createDataFrame([
        good, good,  # a repeat
        (1, "d", "spark", 1, 3.0, True, at(2, 9), at(2, 9, 40)),  # supersedes both
        (2, "d", "flink", 1, 0.0, True, at(2, 9), at(2, 10)),  # odd method, no time
        (3, "d", "linux", None, 1.0, False, at(2, 9), at(2, 10, 0, 1))], RECORDS)  # no iteration, late
    assert dict(rows(quality.run_records_quality(records))) == {
        "null_field": 1, "odd_method": 1, "zero_time_success": 1, "repeat": 1, "superseded": 1, "late": 1}


def test_times_outside_the_whiskers(spark):
    times = [10.0, 11.0, 12.0, 13.0, 14.0, 40.0, -20.0]
    records = spark.createDataFrame([(i, "d", "spark", 1, t, True, at(2), at(2)) for i, t in enumerate(times)], RECORDS)
    assert rows(runs.timing_outliers(records)) == [(5, "spark", "d", 40.0, "high"), (6, "spark", "d", -20.0, "low")]


def test_friends_that_chosen_users_share(spark):
    edges = spark.createDataFrame([(1, 3), (3, 1), (2, 3), (3, 2), (1, 2), (2, 1)], "u BIGINT, v BIGINT")
    chosen = spark.createDataFrame([(1, 1), (2, 2), (3, 9), (4, 1)], "position INT, user_id BIGINT")
    assert rows(cohort.cohort_mutual_friends(edges, chosen)) == [(1, 2, True, 1), (1, 9, False, 0), (2, 9, False, 0)]


def test_shapes_of_failures(spark):
    logs = spark.createDataFrame([
        (4, "spark", 1, "start\nlost task 17 of 20\n\n"), (3, "spark", 1, "lost task 3 of 9"), (5, "spark", 1, ""),
        (6, "spark", 0, "EXECUTION_TIME: 2")], "run_id BIGINT, method STRING, exit_code INT, output STRING")
    assert rows(runs.failure_signatures(logs)) == [("spark", 1, "", 1, 5), ("spark", 1, "lost task # of #", 2, 3)]


def test_last_file_read_wins(spark):
    lines = spark.createDataFrame([(1, "shard1", "1,2\t5"), (2, "shard1", "2,1\t6"), (3, "shard10", "1,2\t7"), (4, "shard10", "1,2\t0"),
                                   (5, "Shard1", "1,2\t8"), (6, "shard1", "3,3\t1")], "line_id BIGINT, file STRING, line STRING")
    files = spark.createDataFrame([(1, "shard1"), (2, "shard10"), (3, "shard1"), (4, "none")], "position INT, file STRING")
    parsed = parse_pair_counts(lines.select(F.struct("file", F.col("line_id").alias("line")).alias("line_id"), "line"))
    assert rows(shards.counts_in_read_order(parsed, files)) == [(1, 2, 6, 3), (3, 3, 1, 3)]
    assert rows(shards.counts_in_read_order(parsed, files.where("position < 3"))) == [(1, 2, 7, 2), (3, 3, 1, 1)]


def test_backtest_without_hidden_or_known_friendships(spark):
    none = spark.createDataFrame([], "u BIGINT, v BIGINT")
    assert rows(graph_analytics.backtest_recommendations(none, 2)) == [(1, 0, 0, None, None), (2, 0, 0, None, None)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_weeks_begin_on_monday_in_utc(spark, zone):
    # 2 February 2026 was a Monday.
    records = spark.createDataFrame([
        (1, "d", "spark", 1, 4.0, True, at(1, 23, 59), at(2)), (2, "d", "spark", 1, 5.0, True, at(2), at(2)),
        (3, "d", "spark", 1, 7.0, True, at(8, 23), at(9)), (4, "d", "spark", 1, 3.0, True, at(16), at(16))], RECORDS)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = runs.weekly_trend(records).drop("dataset", "method").orderBy("week_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = datetime.date
    assert [tuple(r) for r in got] == [(day(2026, 1, 26), 1, 4.0, None, None), (day(2026, 2, 2), 2, 6.0, 4.0, 0.5),
                                       (day(2026, 2, 16), 1, 3.0, 6.0, -0.5)]


def test_hours_close_when_a_later_record_arrives(spark, tmp_path):
    batches = [
        [(1, "d", "spark", 1, 2.0, True, at(2, 9, 10), at(2, 9, 20))],
        [(2, "d", "spark", 1, 4.0, True, at(2, 9, 50), at(2, 12))],  # the last moment for hour 9
        [(3, "d", "linux", 1, None, False, at(2, 12), at(2, 12, 0, 1))],  # not counted, but closes hour 9
        [(4, "d", "spark", 1, 9.0, True, at(2, 9), at(2, 12, 30))],  # too late
        [(5, "d", "spark", 1, 1.0, True, at(2, 13), at(2, 13, 5))]]  # still open at the end
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for batch in batches:
        spark.createDataFrame(batch, RECORDS).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(RECORDS).parquet(source)
        windows.start_closed_run_times(stream, out, str(tmp_path / "state")).awaitTermination()  # restarts each time
    emitted = spark.read.schema(windows.WINDOW_SCHEMA).parquet(out)
    got = windows.with_closing_times(emitted, spark.read.parquet(source)).withColumns(
        {c: F.date_format(c, "HH:mm:ss") for c in ("window_start", "closed_by")})
    assert rows(got) == [("09:00:00", "spark", 2, 3.0, 4.0, "12:00:01")]


def test_overlap_of_many_datasets_in_blocks(spark):
    words = {f"d{n:02}": {w for w in range(2, 40) if n % w == 0} | {100 + n} for n in range(1, 31)}
    lines = spark.createDataFrame([(d, " ".join(map(str, some))) for d, some in words.items()], "dataset STRING, text STRING")
    expected = {(a, b, len(words[a] & words[b]), len(words[a] & words[b]) / len(words[a] | words[b]))
                for a in words for b in words if a < b and words[a] & words[b]}
    for block in (4, 256):
        assert {tuple(r) for r in text.vocabulary_overlap(lines, block=block).collect()} == expected


def test_common_words_are_counted_before_pairs_are_written():
    members = pa.array([[0, 1, 2]] * 5000 + [[1, 2]] * 3000)
    same = pa.array([0] * 8000, pa.int32())
    batch = pa.RecordBatch.from_arrays([same, same, members, members], ["at", "to", "left", "right"])
    found = [tuple(r.values()) for part in text._count_shared(iter([batch, batch]), 4) for r in part.to_pylist()]
    assert sorted(found) == [(0, 1, 10000), (0, 2, 10000), (1, 2, 16000)]
