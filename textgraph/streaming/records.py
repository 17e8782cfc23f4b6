"""Keep a current run-records table (one row per run) up to date from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgraph.operators.runs import latest_records
from textgraph.streaming.tables import read_current, upsert_batch


def _merge(table: str, compact_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(latest_records(batch), batch_id, table, latest_records, compact_every)
    return apply


def start_records_upsert(records: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         compact_every: int = 10):
    """Upsert each micro-batch into ``table``: a row replaces the stored one only when its
    recorded_at is later, so late and repeated records never overwrite newer ones.

    Each batch is reduced to its newest row per run and appended as a delta; every
    ``compact_every`` batches the table is compacted to one row per run."""
    writer = (records.writeStream.foreachBatch(_merge(table, compact_every))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_records_upsert(spark: SparkSession, records: DataFrame, table: str, checkpoint: str) -> DataFrame:
    query = start_records_upsert(records, table, checkpoint)
    query.awaitTermination()
    current = read_current(spark, table, reduce=latest_records)
    if current is None:
        return spark.createDataFrame([], records.schema)
    return current
