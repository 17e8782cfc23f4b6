"""Streaming queries over a folder of tables: each runs its stream over everything
available (restartable from its checkpoint) and returns the resulting table.

Checkpoints and result tables go under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgraph.plans.sql_common import ADJACENCY_CTE
from textgraph.session import work_dir
from textgraph.sources.tables import load_table
from textgraph.streaming.recommendations import current_recommendations, start_recommendation_stream
from textgraph.streaming.records import run_records_upsert
from textgraph.streaming.sources import stream_table
from textgraph.streaming.windows import (WINDOW_SCHEMA, final_windows, start_closed_run_times, start_windowed_run_times,
                                         with_closing_times)
from textgraph.streaming.word_count import run_word_count_stream


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per file kept up to date from a stream of lines, restartable."""
    base = work_dir(spark, "streaming-word-count")
    return run_word_count_stream(spark, stream_table(spark, folder, "text_lines"),
                                 f"{base}/table", f"{base}/checkpoint")


def streaming_records_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current run-records table kept up to date from a stream, restartable."""
    base = work_dir(spark, "streaming-records")
    return run_records_upsert(spark, stream_table(spark, folder, "run_records"),
                              f"{base}/table", f"{base}/checkpoint")


def windowed_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-method run-time statistics from a stream, late records ignored."""
    base = work_dir(spark, "windowed-run-times")
    query = start_windowed_run_times(stream_table(spark, folder, "run_records"), f"{base}/windows",
                                     f"{base}/checkpoint")
    query.awaitTermination()
    return final_windows(spark, f"{base}/windows", load_table(spark, folder, "run_records"))


def windowed_run_times_emitted(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly windows a stream has emitted by its last record, and the record time that closed each."""
    base = work_dir(spark, "closed-run-times")
    start_closed_run_times(stream_table(spark, folder, "run_records"), f"{base}/windows", f"{base}/checkpoint").awaitTermination()
    emitted = spark.read.schema(WINDOW_SCHEMA).parquet(f"{base}/windows")
    return with_closing_times(emitted, load_table(spark, folder, "run_records"))


def streaming_friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone's recommendations kept current while friend lists arrive and replace earlier ones."""
    base = work_dir(spark, "streaming-recommendations")
    start_recommendation_stream(stream_table(spark, folder, "friend_lines"), f"{base}/tables", f"{base}/checkpoint").awaitTermination()
    return current_recommendations(spark, f"{base}/tables")


#: The adjacency tables with only the last list of each user.
_LAST_LISTS = ADJACENCY_CTE.replace("adj AS (", "adj_all AS (", 1).replace("adj_e AS (", """adj AS (
  SELECT * FROM adj_all QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1),
adj_e AS (""", 1)

STREAMING_FRIEND_RECOMMENDATIONS_SQL = f"WITH {_LAST_LISTS} SELECT user_id, recommendations FROM adj_recs"

WINDOWED_RUN_TIMES_SQL = """WITH r AS (
  SELECT *, date_trunc('hour', started_at) AS window_start FROM run_records
  WHERE success AND execution_time_seconds IS NOT NULL)
SELECT window_start, method, count(*) AS runs, avg(execution_time_seconds) AS mean_time,
       max(execution_time_seconds) AS max_time
FROM r WHERE recorded_at <= window_start + INTERVAL 3 HOUR GROUP BY 1, 2"""

WINDOWED_RUN_TIMES_EMITTED_SQL = f"""WITH w AS ({WINDOWED_RUN_TIMES_SQL})
SELECT w.*, (SELECT min(recorded_at) FROM run_records WHERE recorded_at > w.window_start + INTERVAL 3 HOUR) AS closed_by
FROM w WHERE w.window_start + INTERVAL 3 HOUR < (SELECT max(recorded_at) FROM run_records)"""
