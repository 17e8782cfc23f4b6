"""Core numbers: how deep inside the friendship graph a user is.

A user is in the k-core if they stay when everyone with fewer than k friends is removed again and
again. Hubs with many loosely linked friends have a low core number, members of dense circles a high one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgraph.session import stored

#: Users whose friendships are no more than this many are few enough to be sent to every task.
FEW = 1_000_000


def core_numbers(edges: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, degree, core``: each user's number of friends and the largest k whose k-core holds them.

    ``edges`` holds distinct ``(u, v)`` rows in both directions; users without friends have core 0.
    Nobody is removed one by one. Every user starts with their number of friends, and in each
    round takes the largest h for which h of their friends have at least h (Lü et al., 2016).
    These numbers only fall, and where they rest are the core numbers. A number can only fall
    after that of a friend fell below it, so a round looks at the friends of those users alone.
    Friends with equal numbers are one row by the time they are put in order. At most about
    sqrt(2m) different numbers occur among m friendships, so a hub's rows stay few.
    """
    edges = stored(edges.select("u", "v"), "edges")
    cores = stored(edges.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
                   .select("u", "degree", F.col("degree").alias("core"), F.lit(2 ** 62).alias("before")), "cores")
    falling = Window.partitionBy("u").orderBy(F.desc("theirs"))
    while concerned := cores.where("core < before").agg(F.sum("degree")).first()[0]:
        how = "broadcast" if concerned <= FEW else "merge"
        fallen = cores.where("core < before").select(F.col("u").alias("v"), F.col("core").alias("now"), "before").hint(how)
        passed = edges.join(fallen, "v").select("u", "now", "before").hint(how).join(cores.select("u", "core"), "u")
        due = passed.where((F.col("now") < F.col("core")) & (F.col("before") >= F.col("core"))).select("u").distinct().hint(how)
        theirs = cores.select(F.col("u").alias("v"), F.col("core").alias("theirs")).hint("merge")
        at_least = (edges.join(due, "u", "left_semi").join(theirs, "v").groupBy("u", "theirs").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("n", F.sum("n").over(falling)))
        found = at_least.groupBy("u").agg(F.max(F.least("theirs", "n")).alias("now")).hint(how)
        cores = stored(cores.join(found, "u", "left").select("u", "degree", F.coalesce("now", "core").alias("core"), F.col("core").alias("before")), "cores")
    found = cores.select(F.col("u").alias("user_id"), "degree", "core").hint("merge")
    return (users.join(found, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("degree", "core")]))
