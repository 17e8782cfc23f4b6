"""Declared schemas of the input tables and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "text_lines": "line_id BIGINT, dataset STRING, text STRING",
    "friend_lines": "line_id BIGINT, source STRING, line STRING",
    "evidence_lines": "line_id BIGINT, shard INT, line STRING",
    "pair_count_lines": "line_id BIGINT, shard INT, line STRING",
    "pair_count_files": "position INT, file STRING",
    "pair_count_file_lines": "line_id BIGINT, file STRING, line STRING",
    "scored_list_lines": "line_id BIGINT, shard INT, line STRING",
    "report_cohort": "position INT, user_id BIGINT",
    "run_outputs": ("run_id BIGINT, dataset STRING, method STRING, iteration INT, exit_code INT, "
                    "output STRING, started_at TIMESTAMP"),
    "run_records": ("run_id BIGINT, dataset STRING, method STRING, iteration INT, "
                    "execution_time_seconds DOUBLE, success BOOLEAN, started_at TIMESTAMP, "
                    "recorded_at TIMESTAMP"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
