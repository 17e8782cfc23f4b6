"""Exact quantiles without gathering a group into one task.

Equal values are counted first, so a value that occurs a million times is one row. The
distinct values are then range-partitioned and sorted across the cluster by (group, value);
each one's rank is the count of smaller values in its partition plus those of the same
group in earlier partitions. Only one row per (group, partition) is combined for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgraph.session import checkpoint_dir


def ranked_values(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``*groups, v, first, last, n``: the 0-based ranks that each distinct non-null value takes."""
    checkpoint_dir(df.sparkSession)
    ordered = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("v"))
               .agg(F.count(F.lit(1)).alias("_k")).orderBy(*groups, "v")
               .select("*", F.spark_partition_id().alias("_p")).checkpoint())
    earlier = Window.partitionBy(*groups).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy(*groups, "_p").agg(F.sum("_k").alias("_k"))
               .select(*groups, "_p", F.coalesce(F.sum("_k").over(earlier), F.lit(0)).alias("_before"),
                       F.sum("_k").over(Window.partitionBy(*groups)).alias("n")))
    inside = Window.partitionBy(*groups, "_p").orderBy("v")
    last = F.col("_before") + F.col("_through") - 1
    return (ordered.withColumn("_through", F.sum("_k").over(inside)).join(offsets, [*groups, "_p"])
            .select(*groups, "v", (last - F.col("_k") + 1).alias("first"), last.alias("last"), "n"))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and each named quantile, linearly interpolated at position p(n-1)."""
    ranked = ranked_values(df, groups, value)
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos)
        frac = pos - lo
        aggs += [F.max(F.when(lo.between(F.col("first"), F.col("last")), F.col("v"))).alias(f"_{name}_lo"),
                 F.max(F.when((lo + 1).between(F.col("first"), F.col("last")), F.col("v"))).alias(f"_{name}_hi"),
                 F.first(frac).alias(f"_{name}_f")]
    out = ranked.groupBy(*groups).agg(*aggs)
    cols = [*groups, "n"]
    for name in probs:
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append(F.when((fr == 0) | hi.isNull(), lo).otherwise(lo + (hi - lo) * fr).alias(name))
    return out.select(*cols)
