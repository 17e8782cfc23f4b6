"""Hourly per-method run-time statistics over a stream of run records.

A record belongs to the UTC hour containing its ``started_at``. It is late, and
ignored, when its ``recorded_at`` is more than ``allowed_lateness`` after the end of
that hour. Because records arrive in ``recorded_at`` order, an hour can no longer
change once a record started more than lateness + 1 hour after the hour began has
been seen; the watermark on the hour start encodes exactly that, so each window is
emitted once (append mode) and its state is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textgraph.operators.runs import successful_runs


WINDOW_SCHEMA = "window_start TIMESTAMP, method STRING, runs BIGINT, mean_time DOUBLE, max_time DOUBLE"


def counted_rows(records: DataFrame, allowed_lateness_hours: int = 2) -> DataFrame:
    """Successful, not-late records tagged with their hour: ``window_start`` and the record."""
    # Whole hours since the epoch are UTC hours, whatever the session's time zone.
    start = F.timestamp_seconds(F.floor(F.unix_seconds("started_at") / 3600) * 3600)
    return (successful_runs(records).withColumn("window_start", start)
            .where(F.col("recorded_at") <= F.col("window_start")
                   + F.expr(f"INTERVAL {allowed_lateness_hours + 1} HOURS")))


def hourly_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "method").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("execution_time_seconds").alias("mean_time"),
        F.max("execution_time_seconds").alias("max_time"))


def windowed_run_times_stream(records: DataFrame, allowed_lateness_hours: int = 2) -> DataFrame:
    """The streaming aggregation; watermark = newest hour start - (lateness + 1 hour + 1 s)."""
    rows = counted_rows(records, allowed_lateness_hours)
    delay = f"{allowed_lateness_hours + 1} hours 1 second"
    return hourly_stats(rows.withWatermark("window_start", delay))


def start_windowed_run_times(records: DataFrame, path: str, checkpoint: str,
                             allowed_lateness_hours: int = 2, available_now: bool = True):
    """Append each closed window to the Parquet folder ``path``."""
    writer = (windowed_run_times_stream(records, allowed_lateness_hours).writeStream
              .outputMode("append").format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: How much earlier hours are labelled in ``closed_run_times_stream``, so that the hour a
#: record belongs to never runs ahead of the stream's clock.
_LABEL_SHIFT_HOURS = 365 * 24


def _clock_hour(recorded_at: str = "recorded_at") -> Column:
    """The last whole UTC hour strictly before a record's time, in hours since 1970."""
    return F.expr(f"(unix_micros({recorded_at}) - 1) div 3600000000")


def closed_run_times_stream(records: DataFrame, allowed_lateness_hours: int = 2) -> DataFrame:
    """Hourly statistics, each hour emitted once any record arrives too late for it.

    Every record moves the clock by its ``recorded_at``, also one that no hour counts. A
    record gives a row for the clock and, if counted, a row for its hour, labelled
    ``_LABEL_SHIFT_HOURS`` early; the watermark is later than the label of exactly those
    hours that can get no more records.
    """
    wait = allowed_lateness_hours + 1
    hour = F.floor(F.unix_seconds("started_at") / 3600)
    counted = (F.col("success") & F.col("execution_time_seconds").isNotNull()
               & (F.unix_micros("recorded_at") <= (hour + wait) * 3_600_000_000))
    row = lambda at, method, time: F.struct(F.timestamp_seconds(at * 3600).alias("label"), method.alias("method"), time.alias("time"))
    clock = row(_clock_hour(), F.lit(None).cast("string"), F.lit(None).cast("double"))
    own = row(hour - _LABEL_SHIFT_HOURS, F.col("method"), F.col("execution_time_seconds"))
    rows = records.select(F.explode(F.when(counted, F.array(clock, own)).otherwise(F.array(clock))).alias("r")).select("r.*")
    return (rows.withWatermark("label", f"{_LABEL_SHIFT_HOURS + wait} hours").groupBy("label", "method")
            .agg(F.count("time").alias("runs"), F.avg("time").alias("mean_time"), F.max("time").alias("max_time"))
            .where(F.col("runs") > 0)
            .select(F.timestamp_seconds(F.unix_seconds("label") + _LABEL_SHIFT_HOURS * 3600).alias("window_start"),
                    "method", "runs", "mean_time", "max_time"))


def start_closed_run_times(records: DataFrame, path: str, checkpoint: str, allowed_lateness_hours: int = 2):
    """Append each hour to the Parquet folder ``path`` as it closes; stops when the input is read."""
    return (closed_run_times_stream(records, allowed_lateness_hours).writeStream.outputMode("append")
            .format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def with_closing_times(windows: DataFrame, records: DataFrame, allowed_lateness_hours: int = 2) -> DataFrame:
    """Add ``closed_by``, the time of the first record that was too late for the window.

    Records are reduced to the first of every hour, so what is put in order has a row for
    each hour of the stream's life and for each window.
    """
    firsts = records.groupBy(_clock_hour().alias("hour")).agg(F.min("recorded_at").alias("first"))
    needed = (F.unix_seconds("window_start") / 3600 + allowed_lateness_hours + 1).cast("bigint")
    later = Window.orderBy("hour").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return (windows.withColumn("hour", needed).unionByName(firsts, allowMissingColumns=True)
            .withColumn("closed_by", F.min("first").over(later)).where(F.col("window_start").isNotNull())
            .select(*windows.columns, "closed_by"))


def final_windows(spark: SparkSession, closed_path: str, source: DataFrame,
                  allowed_lateness_hours: int = 2) -> DataFrame:
    """All windows once the input has ended: the emitted ones plus those still open.

    At the end of a bounded input the newest hours never close; they are computed from
    the source rows of hours not yet emitted (a batch read of the same files).
    """
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(closed_path)
    newest = closed.agg(F.max("window_start")).first()[0]
    if newest is not None:
        # Hours up to the newest emitted one are all closed; the scan skips them.
        source = source.where(F.col("started_at") >= F.lit(newest) + F.expr("INTERVAL 1 HOUR"))
    open_rows = counted_rows(source, allowed_lateness_hours)
    still_open = hourly_stats(open_rows).join(closed.select("window_start", "method"),
                                              ["window_start", "method"], "left_anti")
    return closed.unionByName(still_open)
