"""Run-log analytics: from captured output to run records, and statistics over records.

A run succeeded when its exit code is 0 and its stripped output has a line that starts
with ``EXECUTION_TIME:`` followed by a decimal number; the first such line gives the
time. Statistics use successful rows only: success true and a non-null time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.text import strip_ws
from textgraph.operators.quantiles import exact_quantiles

TIME_PREFIX = "EXECUTION_TIME:"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
STANDARD_METHODS = ["hadoop", "spark", "linux"]


def output_lines(output_col: str = "output"):
    """The output stripped of Unicode whitespace at both ends, split on LF."""
    return F.split(strip_ws(F.col(output_col)), "\n", -1)


def _time_and_success():
    """Expressions for the first printed time, or null, and for whether the run succeeded."""
    times = F.filter(
        F.transform(F.filter(output_lines(), lambda l: l.startswith(TIME_PREFIX)),
                    lambda l: strip_ws(F.substring(l, len(TIME_PREFIX) + 1, 1 << 30))),
        lambda t: t.rlike(DECIMAL))
    first = F.get(times, 0).try_cast("double")
    return first, (F.col("exit_code") == 0) & first.isNotNull()


def runs_from_logs(logs: DataFrame) -> DataFrame:
    """``run_id, dataset, method, iteration, execution_time_seconds, success`` from run output."""
    first, ok = _time_and_success()
    return logs.select("run_id", "dataset", "method", "iteration",
                       F.when(ok, first).otherwise(F.lit(0.0)).alias("execution_time_seconds"),
                       ok.alias("success"))


def _with_success(logs: DataFrame) -> DataFrame:
    return logs.withColumn("success", _time_and_success()[1])


def failure_excerpts(logs: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` lines of the stripped output of every failed run with output."""
    failed = _with_success(logs).where(~F.col("success") & (strip_ws(F.col("output")) != ""))
    return (failed.select("run_id", F.posexplode(F.slice(output_lines(), 1, n)).alias("pos", "line"))
            .select("run_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def failure_signatures(logs: DataFrame) -> DataFrame:
    """Failed runs grouped by the digit-masked shape of their last non-blank output line."""
    last = F.try_element_at(F.filter(output_lines(), lambda l: strip_ws(l) != ""), F.lit(-1))
    sig = F.coalesce(F.regexp_replace(strip_ws(last), "[0-9]+", "#"), F.lit(""))
    failed = _with_success(logs).where(~F.col("success"))
    return (failed.select("method", "exit_code", sig.alias("signature"), "run_id")
            .groupBy("method", "exit_code", "signature")
            .agg(F.count(F.lit(1)).alias("runs"), F.min("run_id").alias("example_run_id")))


def successful_runs(runs: DataFrame) -> DataFrame:
    """Rows with success true and a known time."""
    return runs.where(F.col("success") & F.col("execution_time_seconds").isNotNull())


def timing_summary(runs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group of successful runs: runs, mean, median, population std, min and max."""
    by = by or ["method"]
    ok = successful_runs(runs)
    moments = ok.groupBy(*by).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("execution_time_seconds").alias("mean"),
        F.stddev_pop("execution_time_seconds").alias("std"),
        F.min("execution_time_seconds").alias("min"), F.max("execution_time_seconds").alias("max"))
    med = exact_quantiles(ok, by, "execution_time_seconds", {"median": 0.5}).drop("n")
    return (moments.join(med, by, "left")
            .select(*by, "runs", "mean", "median", "std", "min", "max"))


def week_start() -> Column:
    """The Monday of a run's week, which begins at 00:00 UTC whatever the session's time zone."""
    day = F.floor(F.unix_seconds("started_at") / 86400).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def weekly_trend(runs: DataFrame) -> DataFrame:
    """Per file, method and week: successful runs, their median time, and its change.

    The change is against
    the latest earlier week that has runs, and null if there is none or its median is 0.
    """
    by = ["dataset", "method", "week_start"]
    weeks = exact_quantiles(successful_runs(runs).withColumn("week_start", week_start()), by, "execution_time_seconds", {"median_time": 0.5})
    earlier = F.lag("median_time").over(Window.partitionBy("dataset", "method").orderBy("week_start"))
    return (weeks.withColumn("previous_median", earlier)
            .select(*by, F.col("n").alias("runs"), "median_time", "previous_median",
                    (F.try_divide("median_time", "previous_median") - 1).alias("change")))


def timing_by(runs: DataFrame, by: list[str]) -> DataFrame:
    """Per group: count, mean and max of successful times."""
    return successful_runs(runs).groupBy(*by).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("execution_time_seconds").alias("mean_time"),
        F.max("execution_time_seconds").alias("max_time"))


def timing_matrix(runs: DataFrame, methods: list[str] | None = None) -> DataFrame:
    """Dataset x method grid of mean successful time; 0.0 for an empty cell."""
    methods = methods or STANDARD_METHODS
    ok = successful_runs(runs)
    grid = ok.groupBy("dataset").agg(*[
        F.avg(F.when(F.col("method") == m, F.col("execution_time_seconds"))).alias(m) for m in methods])
    return grid.select("dataset", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in methods])


def box_stats(runs: DataFrame) -> DataFrame:
    """Per method: quartiles, whiskers (furthest times within 1.5 IQR) and outlier count."""
    ok = successful_runs(runs)
    q = exact_quantiles(ok, ["method"], "execution_time_seconds", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    t = F.col("execution_time_seconds")
    reach = (ok.join(q.select("method", "_lo", "_hi"), "method")
             .groupBy("method").agg(F.min(F.when(t >= F.col("_lo"), t)).alias("_wl"),
                                     F.max(F.when(t <= F.col("_hi"), t)).alias("_wh")))
    whiskers = (q.join(reach, "method")
                .select("method", F.col("n").alias("runs"), "q1", "median", "q3",
                        F.least("_wl", "q1").alias("whisker_low"), F.greatest("_wh", "q3").alias("whisker_high")))
    return whiskers


def timing_distribution(runs: DataFrame) -> DataFrame:
    stats = box_stats(runs)
    t = F.col("execution_time_seconds")
    outliers = (successful_runs(runs).join(stats.select("method", "whisker_low", "whisker_high"), "method")
                .groupBy("method").agg(F.count_if((t < F.col("whisker_low")) | (t > F.col("whisker_high")))
                                       .alias("outliers")))
    return (stats.join(outliers, "method")
            .select("method", "runs", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"))


def timing_outliers(runs: DataFrame) -> DataFrame:
    """Successful rows outside their method's whiskers, tagged 'low' or 'high'."""
    stats = box_stats(runs).select("method", "whisker_low", "whisker_high")
    t = F.col("execution_time_seconds")
    side = F.when(t < F.col("whisker_low"), "low").when(t > F.col("whisker_high"), "high")
    return (successful_runs(runs).join(stats, "method")
            .select("run_id", "method", "dataset", "execution_time_seconds", side.alias("side"))
            .where(F.col("side").isNotNull()))


def speedups(runs: DataFrame) -> DataFrame:
    """For each ordered pair of methods: mean time of ``other`` over mean time of ``method``.

    The inputs are one row per method, so the pairs are the output itself.
    """
    means = successful_runs(runs).groupBy("method").agg(F.avg("execution_time_seconds").alias("mean"))
    a = means.select("method", F.col("mean").alias("m1"))
    b = means.select(F.col("method").alias("other"), F.col("mean").alias("m2"))
    return (a.join(b, F.col("method") != F.col("other"))
            .select("method", "other", F.when(F.col("m1") != 0, F.col("m2") / F.col("m1")).alias("speedup")))


def speedups_by_dataset(runs: DataFrame) -> DataFrame:
    """Per input file, mean time of ``other`` over mean time of ``method`` for every ordered
    pair of methods that both have successful runs on that file (an equi-join on dataset)."""
    means = successful_runs(runs).groupBy("dataset", "method").agg(F.avg("execution_time_seconds").alias("m1"))
    others = means.select("dataset", F.col("method").alias("other"), F.col("m1").alias("m2"))
    return (means.join(others, "dataset").where(F.col("method") != F.col("other"))
            .select("dataset", "method", "other",
                    F.when(F.col("m1") != 0, F.col("m2") / F.col("m1")).alias("speedup")))


def run_tally(runs: DataFrame) -> DataFrame:
    """Runs, successes, failures and mean successful time per method, plus a total row."""
    ok_time = F.when(F.col("success") & F.col("execution_time_seconds").isNotNull(), F.col("execution_time_seconds"))
    aggs = [F.count(F.lit(1)).alias("runs"),
            F.count_if(F.coalesce(F.col("success"), F.lit(False))).alias("successful"),
            F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("failed"),
            F.avg(ok_time).alias("mean_time")]
    return runs.rollup("method").agg(*aggs, F.grouping("method").alias("_total")) \
        .select("method", "runs", "successful", "failed", "mean_time")


def failure_rate(runs: DataFrame) -> DataFrame:
    failed = ~F.coalesce(F.col("success"), F.lit(False))
    return (runs.groupBy("dataset", "method")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(failed).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("runs")))


def approx_quantiles(runs: DataFrame, probs=(0.5, 0.9, 0.99), k: int = 1000) -> DataFrame:
    """Approximate quantiles per method from mergeable KLL sketches.

    With ``k`` = 1000 a sketch holds a few thousand values whatever the group size, and
    its rank error (about 0.3%) stays well inside one percentile.
    """
    sk = successful_runs(runs).groupBy("method").agg(
        F.kll_sketch_agg_double(F.col("execution_time_seconds"), k).alias("s"))
    names = {0.5: "p50", 0.9: "p90", 0.99: "p99"}
    return sk.select("method", *[F.kll_sketch_get_quantile_double("s", F.lit(p)).alias(names.get(p, f"p{p}"))
                                 for p in probs])


def latest_records(records: DataFrame) -> DataFrame:
    """One row per run_id: its row with the latest recorded_at, every column as stored."""
    cols = records.columns
    latest = records.groupBy("run_id").agg(F.max_by(F.struct(*cols), "recorded_at").alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def failure_history(logs: DataFrame) -> DataFrame:
    """Every failed run with the last success before it in its series, and how many have failed in a row.

    A series holds the runs of one method on one file, by start and id. It is gone through
    day by day: each day's own runs are put in order, then one row per day carries the last
    success and the failures since over to later days, so a long series is not one task's work.
    Output: ``run_id, dataset, method, started_at, last_success_id, last_success_at,
    last_success_seconds, failures_in_row``.
    """
    first, ok = _time_and_success()
    series = ["dataset", "method"]
    runs = logs.select("run_id", *series, "started_at", F.to_date("started_at").alias("day"), ok.alias("ok"), first.alias("seconds"))
    so_far = Window.partitionBy(*series, "day").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    failed = F.count_if(~F.col("ok"))
    # A success remembers how many failures the day had by then; later ones are those in a row.
    success = F.struct("run_id", "started_at", "seconds", "failed")
    placed = runs.withColumn("failed", failed.over(so_far)).withColumn("last", F.last(F.when(F.col("ok"), success), True).over(so_far))
    days = placed.groupBy(*series, "day").agg(F.max("failed").alias("failed"), F.max_by("last", F.struct("started_at", "run_id")).alias("last"))
    by_day = Window.partitionBy(*series).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("failed").over(earlier), F.lit(0))
    carried = (days.withColumn("before", before)
               .withColumn("last", F.when(F.col("last").isNotNull(), F.struct("last.run_id", "last.started_at", "last.seconds", (F.col("before") + F.col("last.failed")).alias("failed"))))
               .select(*series, "day", "before", F.last("last", True).over(earlier).alias("carried")))
    here, there = F.col("last"), F.col("carried")
    known = lambda name: F.coalesce(here[name], there[name])
    in_row = F.when(here.isNotNull(), F.col("failed") - here["failed"]).otherwise(F.col("before") + F.col("failed") - F.coalesce(there["failed"], F.lit(0)))
    return (placed.where(~F.col("ok")).join(carried, [*series, "day"])
            .select("run_id", *series, "started_at", known("run_id").alias("last_success_id"), known("started_at").alias("last_success_at"),
                    known("seconds").alias("last_success_seconds"), in_row.cast("bigint").alias("failures_in_row")))
