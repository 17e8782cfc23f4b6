"""Streaming reads of Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgraph.sources.tables import TABLE_SCHEMAS


def stream_parquet(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None,
                   base_path: str | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder, or a glob of files) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the single file ``<folder>/<name>.parquet`` (a one-file glob under the folder)."""
    folder = folder.rstrip("/")
    return stream_parquet(spark, f"{folder}/{name}.parque[t]", TABLE_SCHEMAS[name], base_path=folder)
