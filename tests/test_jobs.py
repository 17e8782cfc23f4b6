"""Whole jobs: write outputs, read them back, and compare bytes and order."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from textgraph.operators.runs import latest_records
from textgraph.plans import friends as FP
from textgraph.plans import runlogs as RP
from textgraph.plans import shards as SP
from textgraph.plans import wordcount as WP
from textgraph.sources.runs import read_runs
from textgraph.streaming.tables import committed_versions, read_current


def _parts(path):
    out = []
    for p in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(p, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def _write(tmp_path, name, text):
    p = tmp_path / name
    p.write_bytes(text.encode("utf-8"))
    return str(p)


def test_word_count_job_three_styles(spark, tmp_path):
    # A made-up text file with tabs, a no-break space and a CRLF line end.
    src = _write(tmp_path, "in.txt", "the cat  The cat.\n\na\tb c\xa0d the\nit's\r\n")
    WP.word_count_job(spark, [src], str(tmp_path / "uni"), "unicode")
    assert sorted(_parts(tmp_path / "uni")) == sorted(repr((w, n)) for w, n in
                                                     {"the": 2, "The": 1, "cat": 1, "cat.": 1, "a": 1, "b": 1,
                                                      "c": 1, "d": 1, "it's": 1}.items())
    WP.word_count_job(spark, [src], str(tmp_path / "ascii"), "ascii")
    lines = _parts(tmp_path / "ascii")
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].encode()) and "c\xa0d\t1" in lines
    out = str(tmp_path / "space.txt")
    WP.word_count_job(spark, [src], out, "space")
    with open(out, encoding="utf-8", newline="") as fh:
        text = fh.read()
    lines = text.split("\n")[:-1]
    assert "it's\r 1" in lines and " 2" in lines
    assert [ln.rsplit(" ", 1)[0] for ln in lines] == sorted(ln.rsplit(" ", 1)[0] for ln in lines)
    WP.word_count_job(spark, [src], out, "space")
    with open(out, encoding="utf-8", newline="") as fh:
        assert fh.read() == text


def test_recommend_job_writes_sorted_lines_and_report(spark, tmp_path):
    src = _write(tmp_path, "adj.txt", "1\t2,3,4\n2\t1,3,9,10\n3\t1,2,9\n4\t1,10\n7\t\n9\t2,3\n10\t2,4\n")
    FP.recommend_job(spark, [src], str(tmp_path / "out"), cohort_ids=[10, 7, 99])
    assert _parts(tmp_path / "out" / "recommendations") == [
        "1\t9,10", "2\t4", "3\t4,10", "4\t2,3", "7\t", "9\t1,10", "10\t1,3,9"]
    with open(tmp_path / "out" / "cohort_report.txt", encoding="utf-8") as fh:
        assert fh.read().split("\n")[:-1] == [
            "User 10: 1,3,9", "User 7: No recommendations found", "User 99: No recommendations found"]


def test_stage_jobs_round_trip(spark, tmp_path):
    src = _write(tmp_path, "adj.txt", "1\t2,3,4\n2\t1,3,9,10\n3\t1,2,9\n4\t1,10\n7\t\n9\t2,3\n10\t2,4\n")
    SP.map_job(spark, [src], str(tmp_path / "evidence"))
    evidence = _parts(tmp_path / "evidence")
    assert len(evidence) == 31 and sum(1 for e in evidence if e.endswith("\t-1")) == 16
    SP.shard_job(spark, [str(tmp_path / "evidence")], str(tmp_path / "shards"))
    buckets = {os.path.basename(d) for d in glob.glob(str(tmp_path / "shards" / "bucket=*"))}
    assert {"bucket=0", "bucket=4", "bucket=5"} <= buckets
    lists = SP.reduce_job(spark, [str(tmp_path / "shards")], str(tmp_path / "lists"))
    assert _parts(tmp_path / "lists")[0] == "1\t9:2,10:2"
    assert lists.count() == 6
    recs = SP.merge_job(spark, [str(tmp_path / "lists")], str(tmp_path / "recs"))
    assert _parts(tmp_path / "recs") == ["1\t9,10", "2\t4", "3\t4,10", "4\t2,3", "9\t1,10", "10\t1,3,9"]
    assert recs.count() == 6


def test_timing_report_job_reads_array_and_lines(spark, tmp_path):
    # Run records made up for this test.
    recs = [{"dataset": "d1", "method": "a", "iteration": i, "execution_time_seconds": t, "success": True}
            for i, t in enumerate([1.0, 2.0, 3.0])]
    recs += [{"dataset": "d2", "method": "a", "iteration": 1, "execution_time_seconds": 4.0, "success": True},
             {"dataset": "d2", "method": "a", "iteration": 2, "execution_time_seconds": 100.0, "success": True},
             {"dataset": "d1", "method": "b", "iteration": 1, "execution_time_seconds": 2.0, "success": True},
             {"dataset": "d2", "method": "b", "iteration": 1, "execution_time_seconds": 0.0, "success": False},
             {"dataset": "d3", "method": "b", "iteration": 1, "execution_time_seconds": 0.0, "success": False}]
    arr = _write(tmp_path, "runs.json", json.dumps(recs[:4], indent=2))
    jl = _write(tmp_path, "runs.jsonl", "\n".join(json.dumps(r) for r in recs[4:]) + "\n")
    assert read_runs(spark, [arr, jl]).count() == 8
    RP.timing_report_job(spark, [arr, jl], str(tmp_path / "report"))
    summary = json.loads((tmp_path / "report" / "summary.json").read_text())
    assert summary["a"]["mean"] == 22.0 and summary["a"]["median"] == 3.0
    assert abs(summary["a"]["std"] - 39.012818) < 1e-6 and summary["b"] == {
        "mean": 2.0, "median": 2.0, "std": 0.0, "min": 2.0, "max": 2.0}
    matrix = [json.loads(x) for x in _parts(tmp_path / "report" / "timing_matrix")]
    assert matrix == [{"dataset": "d1", "hadoop": 0.0, "spark": 0.0, "linux": 0.0},
                      {"dataset": "d2", "hadoop": 0.0, "spark": 0.0, "linux": 0.0}]
    dist = {d["method"]: d for d in (json.loads(x) for x in _parts(tmp_path / "report" / "timing_distribution"))}
    assert (dist["a"]["q1"], dist["a"]["q3"], dist["a"]["whisker_low"], dist["a"]["whisker_high"],
            dist["a"]["outliers"]) == (2.0, 4.0, 1.0, 4.0, 1)


def test_log_extraction_rules(spark, tmp_path):
    # Made-up run output covering each time-line rule.
    cases = [(0, "noise\nEXECUTION_TIME: 1.5\nEXECUTION_TIME: 9", 1.5, True),
             (0, "EXECUTION_TIME: n/a\nEXECUTION_TIME: .88", 0.88, True),
             (0, "done", 0.0, False),
             (1, "EXECUTION_TIME: 3.0", 0.0, False),
             (0, "x\n EXECUTION_TIME: 2", 0.0, False),
             (0, " EXECUTION_TIME: 2", 2.0, True),
             (0, "EXECUTION_TIME: 1.5\r\nok", 1.5, True),
             (0, "", 0.0, False)]
    logs = spark.createDataFrame(
        [(i, "d", "m", 1, code, out) for i, (code, out, _, _) in enumerate(cases)],
        "run_id BIGINT, dataset STRING, method STRING, iteration INT, exit_code INT, output STRING")
    stored = RP.benchmark_ingest_job(logs, str(tmp_path / "ingest"))
    got = {r.run_id: (r.execution_time_seconds, r.success) for r in stored.collect()}
    assert got == {i: (t, s) for i, (_, _, t, s) in enumerate(cases)}
    totals = [json.loads(x) for x in _parts(tmp_path / "ingest" / "totals")]
    total = [t for t in totals if t.get("method") is None][0]
    assert (total["runs"], total["successful"], total["failed"]) == (8, 4, 4)


def test_merge_records_job_is_idempotent(spark, tmp_path):
    # Run records and their later corrections, made up for this test.
    from pyspark.sql import functions as F
    schema = ("run_id BIGINT, dataset STRING, method STRING, iteration INT, execution_time_seconds DOUBLE, "
              "success BOOLEAN, started_at TIMESTAMP, recorded_at TIMESTAMP")
    base = [(1, "d", "spark", 1, 1.0, True, "2026-02-01 00:00:00", "2026-02-01 00:10:00"),
            (2, "d", "spark", 1, 2.0, True, "2026-02-01 00:00:00", "2026-02-01 00:10:00")]
    newer = [(1, "d", "spark", 1, 5.0, True, "2026-02-01 00:00:00", "2026-02-01 05:00:00"),
             (2, "d", "spark", 1, 9.0, True, "2026-02-01 00:00:00", "2026-02-01 00:05:00")]

    def frame(rows):
        df = spark.createDataFrame(rows, schema.replace("TIMESTAMP", "STRING"))
        return df.withColumn("started_at", F.to_timestamp("started_at")).withColumn(
            "recorded_at", F.to_timestamp("recorded_at"))

    table = str(tmp_path / "records")
    RP.merge_records_job(spark, frame(base), table)
    RP.merge_records_job(spark, frame(newer), table)
    first = sorted((r.run_id, r.execution_time_seconds) for r in read_current(spark, table, reduce=latest_records).collect())
    RP.merge_records_job(spark, frame(newer + base), table)
    again = sorted((r.run_id, r.execution_time_seconds) for r in read_current(spark, table, reduce=latest_records).collect())
    assert first == again == [(1, 5.0), (2, 2.0)]
    assert committed_versions(spark, table) == [1, 2, 3]


def test_last_line_wins_follows_input_order(spark, tmp_path):
    from textgraph.operators.shards import latest_pair_counts
    from textgraph.sources.pairs import read_pair_counts
    # The first input is much larger, so Spark schedules its split first; the order of
    # the inputs, not split size, must decide which count is last.
    small = _write(tmp_path, "b.txt", "1,2\t7\n")
    big = _write(tmp_path, "a.txt", "1,2\t3\n" + "".join(f"{i},{i + 1}\t1\n" for i in range(10, 5000)))
    got = {(r.a, r.b): r.mutual for r in latest_pair_counts(read_pair_counts(spark, [big, small])).collect()}
    assert got[(1, 2)] == 7
    got = {(r.a, r.b): r.mutual for r in latest_pair_counts(read_pair_counts(spark, [small, big])).collect()}
    assert got[(1, 2)] == 3


def test_text_id_job_and_clean_adjacency_job(spark, tmp_path):
    # Made-up adjacency with ids that only compare as text.
    src = _write(tmp_path, "adj.txt", "007\t7,x\n7\t007,10\n10\t7,x\nx\t007,10\n")
    FP.recommend_job(spark, [src], str(tmp_path / "recs"), id_type="string")
    lines = _parts(tmp_path / "recs" / "recommendations")
    assert [ln.split("\t")[0] for ln in lines] == ["007", "7", "10", "x"]
    src2 = _write(tmp_path, "adj2.txt", "1\t2,2,3\n3\t1\n5\t6\n")
    FP.clean_adjacency_job(spark, [src2], str(tmp_path / "clean"))
    assert _parts(tmp_path / "clean") == ["1\t2,3", "2\t1", "3\t1", "5\t6", "6\t5"]


def test_quality_jobs_write_report_and_quarantine(spark, tmp_path):
    # Deliberately malformed friend-list lines, made up for this test.
    src = _write(tmp_path, "adj.txt", "1\t2,2,3\n\nabc\t1\n4\t5\t6\n")
    FP.adjacency_quality_job(spark, [src], str(tmp_path / "q"))
    report = {d["issue"]: d["n"] for d in (json.loads(x) for x in _parts(tmp_path / "q" / "report"))}
    assert (report["blank"], report["bad_user"], report["field_count"], report["repeated_friend"]) == (1, 1, 1, 1)
    held = sorted(json.loads(x)["issue"] for x in _parts(tmp_path / "q" / "quarantine"))
    assert held == ["bad_user", "blank", "field_count"]


def test_shard_job_writes_every_bucket(spark, tmp_path):
    src = _write(tmp_path, "ev.txt", "1,2\t3\n1,2\t4\n")
    SP.shard_job(spark, [src], str(tmp_path / "shards"))
    names = sorted(n for n in os.listdir(tmp_path / "shards") if not n.startswith("."))
    assert names == ["_SUCCESS"] + [f"bucket={b}" for b in range(6)]


def test_log_summary_job(spark, tmp_path):
    logs = spark.createDataFrame([(1, "d", "m", 1, 0, "EXECUTION_TIME: 2"), (2, "d", "m", 2, 0, "EXECUTION_TIME: 4"),
                                  (3, "d", "m", 3, 1, "boom")],
                                 "run_id BIGINT, dataset STRING, method STRING, iteration INT, exit_code INT, "
                                 "output STRING")
    RP.log_summary_job(logs, str(tmp_path / "s"))
    summary = json.loads((tmp_path / "s" / "summary.json").read_text())
    assert summary == {"m": {"mean": 3.0, "median": 3.0, "std": 1.0, "min": 2.0, "max": 4.0}}
    assert len(_parts(tmp_path / "s" / "records")) == 3


def test_word_count_files_with_style_and_file_tags(spark, tmp_path):
    from textgraph.sources.text import read_text
    # Two made-up text files; the second ends its line with CR LF.
    a = _write(tmp_path, "a.txt", "x y x\n")
    b = _write(tmp_path, "b.txt", "y z\r\n")
    tags = sorted((r.dataset, r.text) for r in read_text(spark, [a, b]).collect())
    assert tags == [("a.txt", "x y x"), ("b.txt", "y z")]
    WP.word_count_files(spark, [a, b], str(tmp_path / "out.txt"), mode="unicode", style="space", single_file=True)
    with open(tmp_path / "out.txt", encoding="utf-8") as fh:
        assert fh.read() == "x 2\ny 2\nz 1\n"


def test_each_input_file_gets_its_own_word_counts(spark, tmp_path):
    # Made-up text files; two have the same name in different folders.
    for name, text in [("one/a.txt", "b a b\n"), ("two/a.txt", "c\n"), ("two/A b.txt", "z\ty\n"),
                       ("two/only blanks, 1%.txt", " \n"), ("two/empty.txt", "")]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    inputs = [str(tmp_path / "one"), str(tmp_path / "two")]
    for _ in range(2):  # the second run replaces the first one's output
        WP.word_count_per_file_job(spark, inputs, str(tmp_path / "out"))
        found = sorted(tuple(_parts(d)) for d in glob.glob(str(tmp_path / "out" / "file=*")))
        assert found == [(), (), ("a\t1", "b\t2"), ("c\t1",), ("y\t1", "z\t1")]


def test_recommendation_files_replace_earlier_ones(spark, tmp_path):
    from textgraph.sources.text import written_lines
    schema = "user_id BIGINT, recommendations ARRAY<BIGINT>"
    cohort = spark.createDataFrame([(1, 30), (2, 4), (3, 30)], "position INT, user_id BIGINT")
    FP.write_recommendation_files(spark.createDataFrame([(5, [1])], schema), cohort, str(tmp_path))
    paths = FP.write_recommendation_files(spark.createDataFrame([(30, [7, 8]), (4, [])], schema), cohort, str(tmp_path))
    assert (tmp_path / "friend_recommendations.txt").read_bytes() == b"4\t\n30\t7,8\n"
    got = sorted(tuple(r) for r in written_lines(spark, paths).collect())
    assert got == [("friend_recommendations.txt", 1, 0, "4\t"), ("friend_recommendations.txt", 2, 3, "30\t7,8"),
                   ("report_recommendations.txt", 1, 0, "User 30: 7,8"),
                   ("report_recommendations.txt", 2, 13, "User 4: No recommendations found"),
                   ("report_recommendations.txt", 3, 46, "User 30: 7,8")]


def test_lines_have_the_same_place_in_part_files_as_in_one_file(spark, tmp_path):
    from textgraph.sources.text import written_lines
    recs = spark.range(500).select(F.col("id").alias("user_id"), F.array_repeat("id", (F.col("id") % 7).cast("int")).alias("recommendations"))
    cohort = spark.createDataFrame([(1, 30), (2, 7)], "position INT, user_id BIGINT")
    texts = []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few lines fit one part
    try:
        for single_file in (True, False):
            paths = FP.write_recommendation_files(recs, cohort, str(tmp_path / str(single_file)), single_file=single_file)
            texts.append(sorted(tuple(r) for r in written_lines(spark, paths).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{paths[0]}/part-*")) > 1
    assert texts[0] == texts[1] and len(texts[0]) == 502


def test_places_of_lines_in_a_file_read_in_splits(spark, tmp_path):
    from textgraph.sources.text import written_lines
    lines = [f"line {i} " + "é" * (i % 7) for i in range(3_000)]
    path = _write(tmp_path, "long.txt", "".join(line + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = written_lines(spark, [path]).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    at = 0
    for number, (row, line) in enumerate(zip(got, lines, strict=True), start=1):
        assert (row.line_no, row.byte_start, row.line) == (number, at, line)
        at += len(line.encode()) + 1


def test_a_joined_file_replaces_an_earlier_one(spark, tmp_path):
    from textgraph.sinks.text import _concat_on_name_node, replace_file
    for text in ("first", "second"):
        replace_file(spark, _write(tmp_path, "staged", text), str(tmp_path / "out.txt"))
        assert (tmp_path / "out.txt").read_text() == text and not (tmp_path / "staged").exists()
    # A local file system cannot join files by name: it refuses and leaves them as they are.
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parts = [hadoop.Path(_write(tmp_path, name, name)) for name in ("part-0", "part-1")]
    local = parts[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    assert not _concat_on_name_node(spark, local, parts) and (tmp_path / "part-1").read_text() == "part-1"
