"""Confidence intervals from resampled run times."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Run times that one task resamples; methods with more runs are cut into blocks.
BLOCK = 1_000_000

#: Times drawn in one step, which bounds the memory of a task.
DRAWS = 4_000_000

#: Times drawn in all, unless that gives fewer resamples than ``LEAST`` or more than ``MOST``.
#: The speedups of a few runs lie on few steps, and only many resamples tell these apart.
ALL_DRAWS, LEAST, MOST = 200_000_000, 5_000, 20_000


def _random(method: str, *place: int) -> np.random.Generator:
    """Random numbers that depend on the method and block alone, not on tasks or row order."""
    return np.random.default_rng([crc32(method.encode()), *place])


def resampled_means(times: DataFrame, resamples: int) -> DataFrame:
    """``method, resample, mean``: mean time of each resample, which draws as many times as there are.

    ``times`` has ``run_id, method, seconds``. Blocks are resampled by different tasks: it is
    drawn first how many times come from each block, then which ones.
    """
    blocks = F.broadcast(times.groupBy("method").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")))  # a row a method
    dealt = (times.join(blocks, "method")
             .select("method", "seconds", F.pmod(F.xxhash64("run_id"), "blocks").alias("block")))

    def share_out(sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("block")
        runs, method = int(sizes["n"].sum()), sizes["method"].iloc[0]
        drawn = _random(method).multinomial(runs, sizes["n"] / runs, size=resamples)
        return pd.DataFrame({"method": method, "block": sizes["block"], "drawn": list(drawn.T), "runs": runs})

    def draw(block: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        seconds, (method, place, drawn, runs) = np.sort(block["seconds"].to_numpy()), shares.iloc[0]
        random, part = _random(method, int(place) + 1), np.empty(resamples)
        for i, count in enumerate(drawn):
            part[i] = sum(seconds[random.integers(0, len(seconds), min(DRAWS, count - start))].sum()
                          for start in range(0, count, DRAWS))
        return pd.DataFrame({"method": method, "resample": np.arange(resamples), "part": part / runs})

    shares = (dealt.groupBy("method", "block").agg(F.count(F.lit(1)).alias("n")).groupBy("method")
              .applyInPandas(share_out, "method string, block bigint, drawn array<bigint>, runs bigint"))
    parts = (dealt.groupBy("method", "block").cogroup(shares.groupBy("method", "block"))
             .applyInPandas(draw, "method string, resample int, part double"))
    # Adding in sorted order keeps the last digits the same in every run.
    mean = F.aggregate(F.sort_array(F.collect_list("part")), F.lit(0.0), lambda total, x: total + x)
    return parts.groupBy("method", "resample").agg(mean.alias("mean"))


def speedup_intervals(runs: DataFrame, level: float = 0.95, resamples: int | None = None) -> DataFrame:
    """How many times faster each method is than each other, with a bootstrap interval.

    Uses successful runs with a finite time above 0. Output: ``method, other, runs,
    other_runs, speedup, low, high``, one row per ordered pair of different methods.
    ``speedup`` is the mean time of ``other`` over that of ``method``; ``low`` and ``high``
    enclose the middle ``level`` of the speedups found in ``resamples`` resamples, by default
    5,000 or, with fewer than 40,000 runs, up to 20,000.
    """
    seconds = F.col("execution_time_seconds")
    times = (runs.where(F.col("success") & (seconds > 0) & (seconds < float("inf")))
             .select("run_id", "method", seconds.cast("double").alias("seconds")))
    actual = times.groupBy("method").agg(F.count(F.lit(1)).alias("runs"), F.avg("seconds").alias("actual"))
    if resamples is None:
        resamples = min(MOST, max(LEAST, ALL_DRAWS // max(1, times.count())))
    means = resampled_means(times, resamples).join(F.broadcast(actual), "method")
    others = means.select("resample", *[F.col(c).alias(f"other_{c}") for c in ("method", "runs", "actual", "mean")])
    tails = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    return (means.join(others, "resample").where(F.col("method") != F.col("other_method"))
            .groupBy("method", F.col("other_method").alias("other"), "runs", "other_runs",
                     (F.col("other_actual") / F.col("actual")).alias("speedup"))
            .agg(F.percentile(F.col("other_mean") / F.col("mean"), tails).alias("range"))
            .select("method", "other", "runs", "other_runs", "speedup", F.col("range")[0].alias("low"), F.col("range")[1].alias("high")))
