"""Reports on a short, ordered list of chosen users (a cohort).

The cohort is a small input table; every join below keeps the large side (all users'
lists) in place and filters it by the cohort with a semi join, which the adaptive
planner turns into a broadcast once it has measured the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lists_about(adj: DataFrame, cohort: DataFrame) -> DataFrame:
    """The friend lists that a cohort user owns or is in.

    They hold all evidence on pairs with a cohort user, so recommendations made from them
    are right for the cohort, and lists without a cohort user are never paired.
    """
    people = adj.select("line_id", F.explode(F.array_append("friends", F.col("user_id"))).alias("user_id"))
    wanted = people.join(cohort.select("user_id").distinct(), "user_id", "left_semi").select("line_id").distinct()
    return adj.join(wanted, "line_id", "left_semi")


def cohort_report(recs: DataFrame, cohort: DataFrame) -> DataFrame:
    """``position, user_id, line``: 'User 7: c1,c2' or 'User 7: No recommendations found'."""
    ids = cohort.select("user_id").distinct()
    mine = recs.join(ids, "user_id", "left_semi")
    joined = cohort.join(mine, "user_id", "left")
    listed = F.array_join(F.transform("recommendations", lambda x: x.cast("string")), ",")
    text = F.when(F.coalesce(F.size("recommendations"), F.lit(0)) > 0, listed) \
            .otherwise(F.lit("No recommendations found"))
    return joined.select("position", "user_id",
                         F.concat(F.lit("User "), F.col("user_id").cast("string"), F.lit(": "), text).alias("line"))


def cohort_pairs(cohort: DataFrame) -> DataFrame:
    """Every unordered pair of distinct cohort ids, ``user_a < user_b``.

    The cohort is a short list of chosen users, so all its pairs are the output itself.
    """
    ids = cohort.select("user_id").distinct()
    a = ids.select(F.col("user_id").alias("user_a"))
    b = ids.select(F.col("user_id").alias("user_b"))
    return a.join(b, F.col("user_a") < F.col("user_b"))


def recommendation_overlap(recs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Number of recommended ids shared by every two cohort users."""
    ids = cohort.select("user_id").distinct()
    items = (recs.join(ids, "user_id", "left_semi")
             .select("user_id", F.explode(F.array_distinct("recommendations")).alias("c")))
    a = items.select(F.col("user_id").alias("user_a"), "c")
    b = items.select(F.col("user_id").alias("user_b"), "c")
    shared = (a.join(b, "c").where(F.col("user_a") < F.col("user_b"))
              .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("shared")))
    return (cohort_pairs(cohort).join(shared, ["user_a", "user_b"], "left")
            .select("user_a", "user_b", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared")))


def recommendation_explanations(adj: DataFrame, top: DataFrame, cohort: DataFrame) -> DataFrame:
    """For cohort users' ranked candidates, the ids whose lists hold both user and candidate."""
    ids = cohort.select("user_id").distinct()
    mine = top.join(ids, "user_id", "left_semi")
    entries = adj.select("line_id", F.col("user_id").alias("via"),
                         F.posexplode("friends").alias("pos", "f"))
    side_u = entries.join(mine.select(F.col("user_id").alias("f")).distinct(), "f", "left_semi") \
        .select("line_id", "via", F.col("f").alias("user_id"), F.col("pos").alias("pu"))
    wanted = mine.select("user_id", "candidate")
    pairs = side_u.join(wanted, "user_id")
    side_c = entries.select("line_id", F.col("f").alias("candidate"), F.col("pos").alias("pc"))
    links = (pairs.join(side_c, ["line_id", "candidate"]).where(F.col("pu") != F.col("pc"))
             .groupBy("user_id", "candidate").agg(F.sort_array(F.collect_set("via")).alias("via")))
    return (mine.join(links, ["user_id", "candidate"], "left")
            .select("user_id", "rank", "candidate", "mutual",
                    F.coalesce("via", F.array().cast("array<bigint>")).alias("via")))


def cohort_mutual_friends(edges: DataFrame, cohort: DataFrame) -> DataFrame:
    """For every two cohort ids: are they neighbours, and how many neighbours they share.

    ``edges`` is the undirected graph as distinct (u, v) rows in both directions.
    """
    ids = cohort.select("user_id").distinct()
    mine = edges.join(ids.select(F.col("user_id").alias("u")), "u", "left_semi")
    a = mine.select(F.col("u").alias("user_a"), F.col("v").alias("w"))
    b = mine.select(F.col("u").alias("user_b"), F.col("v").alias("w"))
    shared = (a.join(b, "w").where(F.col("user_a") < F.col("user_b"))
              .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("mutual")))
    linked = mine.select(F.col("u").alias("user_a"), F.col("v").alias("user_b"), F.lit(True).alias("friends"))
    return (cohort_pairs(cohort).join(shared, ["user_a", "user_b"], "left")
            .join(linked, ["user_a", "user_b"], "left")
            .select("user_a", "user_b", F.coalesce("friends", F.lit(False)).alias("friends"),
                    F.coalesce("mutual", F.lit(0)).cast("bigint").alias("mutual")))
