"""Session and shared-folder helpers.

Jobs that cut lineage or keep streaming state need a folder every executor can reach.
That folder comes from the cluster's ``spark.checkpoint.dir`` setting; only a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "textgraph",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on first use.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``. A local
    session with neither gets a new temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="textgraph-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created here)."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts lineage as a checkpoint does, but Spark then knows the true size. A checkpoint keeps
    the estimate, which every join multiplies, so it gets out of hand in long loops.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions to aim for when spreading work explicitly."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(configured), 1)
    except (TypeError, ValueError):
        return max(spark.sparkContext.defaultParallelism, 1)
