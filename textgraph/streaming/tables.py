"""Versioned Parquet tables with commit markers, written by full versions and deltas.

Layout under ``<table>``: ``v=<n>/`` holds version ``n`` (a full copy or only the rows
changed in that step) and ``_commits/<n>.full`` or ``_commits/<n>.delta`` marks it
complete. A reader takes the newest full version at or below the version it wants and
every delta after it, and reduces those rows to one row per key. Streaming jobs write
the rows of each micro-batch as a delta (work in proportion to the batch) and compact
to a full version every few batches. Versions are never removed here.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed versions and their kinds (``full`` or ``delta``), from one folder listing."""
    commits, fs = _fs(spark, f"{table.rstrip('/')}/_commits")
    if not fs.exists(commits):
        return {}
    out = {}
    for st in fs.listStatus(commits):
        number, _, kind = str(st.getPath().getName()).partition(".")
        if number.isdigit() and kind in ("full", "delta"):
            out[int(number)] = kind
    return out


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(committed(spark, table))


def read_versions(spark: SparkSession, table: str, at_most: int | None = None) -> DataFrame | None:
    """Rows of the newest full version at or below ``at_most`` and every later delta (not reduced)."""
    versions = {v: k for v, k in committed(spark, table).items() if at_most is None or v <= at_most}
    if not versions:
        return None
    fulls = [v for v, k in versions.items() if k == "full"]
    start = max(fulls) if fulls else min(versions)
    wanted = sorted(v for v in versions if v >= start)
    base = table.rstrip("/")
    return spark.read.parquet(*[f"{base}/v={v}" for v in wanted])


def read_current(spark: SparkSession, table: str, at_most: int | None = None,
                 reduce: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """The table as of ``at_most`` (default: newest), reduced to one row per key by ``reduce``.

    Without ``reduce`` the newest version must be full (as ``write_version`` makes it).
    """
    rows = read_versions(spark, table, at_most)
    if rows is None:
        return None
    return reduce(rows) if reduce is not None else rows


def _commit(spark: SparkSession, table: str, version: int, kind: str) -> None:
    marker, fs = _fs(spark, f"{table.rstrip('/')}/_commits/{version}.{kind}")
    fs.create(marker, True).close()


def write_version(df: DataFrame, table: str, version: int | None = None, kind: str = "full") -> DataFrame:
    """Write ``df`` as version ``version`` (default: one past the newest) and commit it.

    Rewriting the same version from the same input gives the same table, so a step
    replayed after a failure is harmless.
    """
    spark = df.sparkSession
    if version is None:
        existing = committed_versions(spark, table)
        version = (existing[-1] + 1) if existing else 1
    target = f"{table.rstrip('/')}/v={version}"
    df.write.mode("overwrite").parquet(target)
    _commit(spark, table, version, kind)
    return spark.read.parquet(target)


def upsert_batch(batch: DataFrame, batch_id: int, table: str, reduce: Callable[[DataFrame], DataFrame],
                 compact_every: int = 10) -> None:
    """Record a micro-batch as version ``batch_id + 1``: a delta of its rows, or every
    ``compact_every`` batches a full version reduced from the table and the batch."""
    version = batch_id + 1
    if version % compact_every == 0:
        prev = read_versions(batch.sparkSession, table, at_most=batch_id)
        rows = batch if prev is None else prev.unionByName(batch)
        write_version(reduce(rows), table, version, "full")
    else:
        write_version(batch, table, version, "delta")
