"""Physical plan shape: partial aggregation, group limits, pruning and no Python in hot paths."""

from __future__ import annotations

from textgraph.plans import friends, runlogs, wordcount
from tests.conftest import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendations_use_partial_top_k_and_no_python(spark, data_root):
    plan = _plan(friends.friend_recommendations(spark, folder(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_word_count_combines_before_shuffle_and_prunes_columns(spark, data_root):
    df = wordcount.word_count_unicode(spark, folder(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "ReadSchema: struct<line_id:bigint,text:string>" in plan or "struct<text:string" in plan
    assert "dataset" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, data_root):
    from textgraph.operators.runs import successful_runs
    from textgraph.sources.tables import load_table
    df = successful_runs(load_table(spark, folder(data_root, "sf0.001"), "run_records")).select("method")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(success), EqualTo(success,true), IsNotNull(execution_time_seconds)]" in plan \
        or ("EqualTo(success,true)" in plan and "IsNotNull(execution_time_seconds)" in plan)


def test_median_does_not_gather_a_group(spark, data_root):
    plan = _plan(runlogs.timing_report(spark, folder(data_root, "sf0.001")))
    assert "percentile" not in plan.lower()


def test_recommendations_read_the_input_once(spark, data_root):
    df = friends.friend_recommendations(spark, folder(data_root, "sf0.1"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("friend_lines.parquet") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
