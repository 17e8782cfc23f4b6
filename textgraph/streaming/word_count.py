"""Running word counts per corpus file over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators.text import tokenize
from textgraph.streaming.tables import read_current, upsert_batch


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregation ``dataset, word, count``; the state store keeps running totals."""
    return tokenize(lines, "text", "unicode", keep=["dataset"]).groupBy("dataset", "word") \
        .agg(F.count(F.lit(1)).alias("count"))


def latest_counts(rows: DataFrame) -> DataFrame:
    """Running totals only grow, so the newest total of a key is its largest."""
    return rows.groupBy("dataset", "word").agg(F.max("count").alias("count"))


def _upsert(table: str, compact_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table, latest_counts, compact_every)
    return apply


def start_word_count_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None, compact_every: int = 10):
    """Keep ``table`` equal to the word counts of every line seen so far.

    Each micro-batch emits the keys whose totals changed (update mode) and appends them
    as a delta version of the table (a full version every ``compact_every`` batches);
    the query checkpoint records offsets and state, so a restart resumes after the last
    committed batch without losing or recounting rows.
    """
    writer = (running_word_counts(lines).writeStream.outputMode("update")
              .foreachBatch(_upsert(table, compact_every))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_word_count_stream(spark: SparkSession, lines: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Process everything available, then return the current result table."""
    query = start_word_count_stream(lines, table, checkpoint)
    query.awaitTermination()
    current = read_current(spark, table, reduce=latest_counts)
    if current is None:
        return spark.createDataFrame([], "dataset STRING, word STRING, count BIGINT")
    return current
