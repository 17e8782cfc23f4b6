"""Run records as JSON: either one JSON array per file or one object per line."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_RECORD_SCHEMA = ("run_id BIGINT, dataset STRING, method STRING, iteration INT, "
                     "execution_time_seconds DOUBLE, success BOOLEAN, started_at TIMESTAMP, "
                     "recorded_at TIMESTAMP")

# The five fields every run record carries; the others are optional.
CORE_FIELDS = ["dataset", "method", "iteration", "execution_time_seconds", "success"]


def read_runs(spark: SparkSession, paths, schema: str = RUN_RECORD_SCHEMA, fmt: str = "auto") -> DataFrame:
    """Read run records with a declared schema.

    Files that hold one JSON array are read whole (multi-line mode parses an array into
    one row per element); files of JSON Lines are read line by line. The format of each
    file is told apart by its opening bracket when ``fmt`` is ``auto``; pass ``array``
    or ``lines`` to skip that probe.
    """
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    if fmt == "array":
        return spark.read.schema(schema).option("multiLine", "true").json(paths)
    if fmt == "lines":
        return spark.read.schema(schema).json(paths)
    # One small row per file: JSON Lines never has a line starting with '['.
    probe = (spark.read.schema("value STRING").text(paths)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("value").rlike(r"^\s*\[").alias("opens_array"))
             .groupBy("path").agg(F.max("opens_array").alias("is_array")))
    # File metadata spells paths as URLs, the reader takes them plain.
    kinds = {unquote(r["path"]): bool(r["is_array"]) for r in probe.collect()}
    array_files = [p for p, is_array in kinds.items() if is_array]
    line_files = [p for p, is_array in kinds.items() if not is_array]
    frames = []
    if array_files:
        frames.append(spark.read.schema(schema).option("multiLine", "true").json(array_files))
    if line_files:
        frames.append(spark.read.schema(schema).json(line_files))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
