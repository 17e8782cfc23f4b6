"""Lasting shifts in run times: the weeks in which a method became slower or faster on a file for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgraph.operators.runs import successful_runs, week_start


def run_time_shifts(runs: DataFrame, penalty: float = 3.0) -> DataFrame:
    """``dataset, method, week_start, runs, time_before, time_after, change``: a row per shift.

    Each series of one method on one file is cut into stretches of weeks with a steady run time.
    Of all ways to cut it, the one is taken whose weekly means lie closest to those of their
    stretches (squared distance of logarithms, weighed by runs), where each cut costs ``penalty``
    times the variance of runs within a week times the logarithm of the number of runs. The best
    cuts of the first weeks are kept for every number of weeks, so time grows with its square.

    A row stands for the first week of a new stretch: its runs, the geometric mean time before and
    in it, and their ratio less 1. Times of 0 or less are left out. A series without two runs in
    any week has no variance to compare with, and no shifts.
    """
    series = ["dataset", "method"]
    log_time = F.log("execution_time_seconds")
    weeks = (successful_runs(runs).where(F.col("execution_time_seconds") > 0).groupBy(*series, week_start().alias("week"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(log_time).alias("s"), F.var_pop(log_time).alias("spread")))
    through = Window.partitionBy(*series).orderBy("week")
    sums = weeks.select(*series, "n", "spread", F.struct(
        "week", F.sum("n").over(through).cast("double").alias("n"), F.sum("s").over(through).alias("s"),
        F.sum(F.col("s") * F.col("s") / F.col("n")).over(through).alias("r")).alias("sums"))
    none = F.struct(F.lit(None).cast("date").alias("week"), *[F.lit(0.0).alias(c) for c in "nsr"])
    whole = sums.groupBy(*series).agg(F.concat(F.array(none), F.array_sort(F.collect_list("sums"))).alias("w"),
                                      F.try_divide(F.sum(F.col("spread") * F.col("n")), F.sum(F.col("n") - 1)).alias("variance"),
                                      F.log(F.sum("n")).alias("log_runs"))
    last = F.size("w") - 1
    at = lambda i: F.get("w", i)
    apart = lambda i, j: at(j)["r"] - at(i)["r"] - F.pow(at(j)["s"] - at(i)["s"], 2) / (at(j)["n"] - at(i)["n"])
    cut = F.lit(penalty) * F.col("variance") * F.col("log_runs")
    first = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("start")))
    best = F.aggregate(F.sequence(F.lit(1), last), first, lambda known, j: F.concat(known, F.array(F.array_min(
        F.transform(known, lambda k, i: F.struct((k["cost"] + apart(i, j) + cut).alias("cost"), i.alias("start")))))))
    # From the last week back: each stretch starts where the best cut before its end lies.
    ends = F.aggregate(F.sequence(last, F.lit(1)), F.array(last), lambda found, j: F.when(
        F.get(found, 0) == j, F.concat(F.array(F.get("best", j)["start"]), found)).otherwise(found))
    cuts = whole.where(F.col("variance").isNotNull()).withColumn("best", best).withColumn("ends", ends)
    mean = lambda i, j: F.exp((at(j)["s"] - at(i)["s"]) / (at(j)["n"] - at(i)["n"]))
    end = lambda step: F.get("ends", F.col("i") + step)
    return (cuts.select(*series, "w", "ends", F.explode(F.sequence(F.lit(1), F.size("ends") - 1)).alias("i")).where(F.col("i") < F.size("ends") - 1)
            .select(*series, at(end(0) + 1)["week"].alias("week_start"), (at(end(1))["n"] - at(end(0))["n"]).cast("bigint").alias("runs"),
                    mean(end(-1), end(0)).alias("time_before"), mean(end(0), end(1)).alias("time_after"))
            .withColumn("change", F.col("time_after") / F.col("time_before") - 1))
