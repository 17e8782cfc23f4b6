"""Recommendations kept current while friend lists arrive and change.

Each line is its user's whole current list and replaces the one before. A batch compares
old and new lists, and only friends who came or went change anything: the pairs they form
with the other friends on the list gain or lose mutual friends. Three tables are kept under
one folder: ``lists`` (current lists), ``pairs`` (signed changes of each pair's counts, which
add up to its current ones) and ``recommendations``, where a batch replaces the users that
one of its pairs touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators.graph import recommend_from_pairs
from textgraph.operators.spread import list_pairs
from textgraph.session import checkpoint_dir, default_parallelism
from textgraph.sources.adjacency import parse_adjacency
from textgraph.streaming.tables import read_current, upsert_batch

LISTS = "user_id BIGINT, line_id BIGINT, friends ARRAY<BIGINT>"
PAIRS = "a BIGINT, b BIGINT, mutual BIGINT, marks BIGINT"
RESULT = "user_id BIGINT, recommendations ARRAY<BIGINT>"


def newest_lists(rows: DataFrame) -> DataFrame:
    """Each user's list from its last line."""
    return rows.groupBy("user_id").agg(F.max("line_id").alias("line_id"), F.max_by("friends", "line_id").alias("friends"))


def summed_pairs(rows: DataFrame) -> DataFrame:
    """Current counts of every pair that has any: mutual friends, and list entries that make it a friendship."""
    return (rows.groupBy("a", "b").agg(F.sum("mutual").alias("mutual"), F.sum("marks").alias("marks"))
            .where((F.col("mutual") != 0) | (F.col("marks") != 0)))


def newest_recommendations(rows: DataFrame) -> DataFrame:
    """Each user's recommendations from the last batch that touched them; null if the user is gone."""
    return rows.groupBy("user_id").agg(F.max_by("recommendations", "batch").alias("recommendations"), F.max("batch").alias("batch"))


def changed_pairs(changes: DataFrame, block: int = 256) -> DataFrame:
    """``a, b, mutual, marks``: how the counts of pairs change as users' lists change.

    ``changes`` has ``user_id, old, friends``: the list before (null for a new user) and now.
    Pairs of friends who both stayed are not formed. A user's own row has a null ``b``.
    """
    entry = lambda side, before: F.transform(side, lambda f: F.struct(f.alias("id"), F.lit(int(before)).alias("before"), F.lit(int(not before)).alias("after")))
    nobody = F.array().cast("array<bigint>")
    entries = (changes.select("user_id", F.explode(F.concat(entry(F.coalesce("old", nobody), True), entry(F.col("friends"), False))).alias("e"))
               .groupBy("user_id", "e.id").agg(F.sum("e.before").alias("before"), F.sum("e.after").alias("after")))
    friend = F.struct("id", "before", "after")
    moved = F.col("before") != F.col("after")
    # No longer than the lists that they come from.
    sides = entries.groupBy("user_id").agg(F.collect_list(F.when(moved, friend)).alias("moved"), F.collect_list(F.when(~moved, friend)).alias("stayed"))
    sides = sides.where(F.size("moved") > 0)
    among = list_pairs(sides, "moved", keep=["user_id"], key=["user_id"], block=block).select("x", "y")
    beside = (sides.where(F.size("stayed") > 0).select("stayed", F.explode("moved").alias("x"))
              .repartition(default_parallelism(changes.sparkSession), "x").select("x", F.explode("stayed").alias("y")))
    x, y = F.col("x"), F.col("y")
    row = lambda a, b, mutual, marks: [a.alias("a"), b.alias("b"), mutual.cast("bigint").alias("mutual"), marks.cast("bigint").alias("marks")]
    pairs = among.unionByName(beside).select(*row(F.least(x["id"], y["id"]), F.greatest(x["id"], y["id"]),
                                                  x["after"] * y["after"] - x["before"] * y["before"], F.lit(0)))
    twice = lambda n: F.expr(f"{n} * ({n} - 1) div 2")  # a friend listed n times pairs with itself
    ids, user, friend_id, none = "bigint", F.col("user_id"), F.col("id"), F.lit(0)
    own = entries.where(moved).select(F.explode(F.array(
        F.struct(*row(friend_id, friend_id, twice("after") - twice("before"), none)),
        F.struct(*row(F.least(user, friend_id), F.greatest(user, friend_id), none, F.col("after") - F.col("before"))))).alias("p")).select("p.*")
    owners = changes.where(F.col("old").isNull()).select(*row(user, F.lit(None).cast(ids), none, F.lit(1)))
    return summed_pairs(pairs.unionByName(own).unionByName(owners))


def _apply(folder: str, k: int, compact_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        current = lambda name, schema, reduce, at_most: read_current(spark, f"{folder}/{name}", at_most, reduce) or spark.createDataFrame([], schema)
        known = current("lists", LISTS, newest_lists, batch_id).select("user_id", F.col("line_id").alias("known_line"), F.col("friends").alias("old"))
        changes = (newest_lists(parse_adjacency(batch)).join(known, "user_id", "left")
                   .where(F.col("known_line").isNull() | (F.col("line_id") > F.col("known_line"))).checkpoint())
        upsert_batch(changes.select("user_id", "line_id", "friends"), batch_id, f"{folder}/lists", newest_lists, compact_every)
        pairs = changed_pairs(changes).checkpoint()
        upsert_batch(pairs, batch_id, f"{folder}/pairs", summed_pairs, compact_every)
        touched = pairs.select(F.explode(F.array("a", "b")).alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
        counts = current("pairs", PAIRS, summed_pairs, batch_id + 1).select("a", "b", "mutual", F.when(F.col("b").isNotNull(), F.col("marks") > 0).alias("_blocked"))
        ranked = touched.join(recommend_from_pairs(counts, k, only=touched), "user_id", "left").withColumn("batch", F.lit(batch_id).cast("bigint"))
        upsert_batch(ranked, batch_id, f"{folder}/recommendations", newest_recommendations, compact_every)
    return apply


def start_recommendation_stream(lines: DataFrame, folder: str, checkpoint: str, k: int = 10, available_now: bool = True,
                                compact_every: int = 10):
    """Keep ``<folder>/recommendations`` equal to what every user's last list gives.

    ``lines`` streams ``line_id, line``. A line counts only if its id is above that of the
    user's known list, so lines that arrive again change nothing, and a batch that is
    replayed after a failure writes the same versions again. A batch reads the counts of all pairs
    once, but forms only pairs with a friend who came or went.
    """
    writer = lines.writeStream.foreachBatch(_apply(folder, k, compact_every)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, recommendations`` for every user on a current list, empty where there are no candidates."""
    rows = read_current(spark, f"{folder}/recommendations", reduce=newest_recommendations)
    if rows is None:
        return spark.createDataFrame([], RESULT)
    return rows.where(F.col("recommendations").isNotNull()).select("user_id", "recommendations")
