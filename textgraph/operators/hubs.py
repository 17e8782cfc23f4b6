"""Candidates who share long friend lists, without pairing such a list with itself.

A list of n friends holds n * n / 2 pairs, though each user needs only a few of them. The
friends of hubs are therefore put into circles: everyone in a circle stands in the same long
lists, equally often. How much two users share over long lists depends on their circles
alone, so circles are compared instead of users, and each user looks through the best
members of the circles that theirs meets.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.operators.spread import list_pairs, pairs_within_groups
from textgraph.session import stored


def _step(count: Column) -> Column:
    """The smallest power of two, as its exponent, that is not below ``count``."""
    return F.length(F.bin(count - 1)) * (count > 1).cast("int")


def both_ways(pairs: DataFrame, *keep: str) -> DataFrame:
    """Rows ``a, b`` and ``b, a`` for each pair."""
    turned = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return pairs.select(F.explode(turned).alias("_p"), *keep).select("_p.a", "_p.b", *keep)


def best_members(members: DataFrame, met: DataFrame, known: DataFrame, k: int, order: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """``user_id, candidate, mutual``: for each user in a circle, at least the ``k`` best in the circles that theirs meets.

    ``members`` has each user's ``circle``, and ``met`` the score ``mutual`` of circle b's users for those of
    circle a. The distinct pairs ``known``, ``user_id, candidate``, are left out, so a user looks through as many more.
    """
    wanted = F.coalesce("known", F.lit(0)) + k + 1  # one more, for the user's own place
    seekers = (members.join(known.groupBy("user_id").agg(F.count(F.lit(1)).alias("known")), "user_id", "left")
               .select("user_id", F.col("circle").alias("a"), wanted.alias("wanted")).withColumn("reach", _step(F.col("wanted"))))
    by_id = Window.partitionBy("circle").orderBy(order(F.col("user_id")))
    places = members.select(F.col("circle").alias("b"), F.col("user_id").alias("candidate"), _step(F.row_number().over(by_id)).alias("step"))
    up_to = F.sum("size").over(Window.partitionBy("a").orderBy(F.desc("mutual")))
    better = up_to - F.sum("size").over(Window.partitionBy("a", "mutual"))
    met = met.join(members.groupBy(F.col("circle").alias("b")).agg(F.count(F.lit(1)).alias("size")), "b").withColumn("better", better)
    asked = (seekers.select("a", "reach").distinct().join(met, "a").where(F.col("better") < F.expr("shiftleft(1L, reach)"))
             .select("a", "b", "reach", "mutual", F.explode(F.sequence(F.lit(0), F.col("reach"))).alias("step")))
    best = Window.partitionBy("a", "reach").orderBy(F.desc("mutual"), order(F.col("candidate")))
    ranked = asked.join(places, ["b", "step"]).select("a", "reach", "candidate", "mutual", F.row_number().over(best).alias("place"))
    found = seekers.join(ranked.where(F.col("place") <= F.expr("shiftleft(1L, reach)")), ["a", "reach"]).where(
        (F.col("place") <= F.col("wanted")) & (F.col("user_id") != F.col("candidate")))
    return found.join(known, ["user_id", "candidate"], "left_anti").select("user_id", "candidate", "mutual")


class LongLists:
    """What the lists in ``long`` say about pairs of users; ``short`` are all other lists.

    Both have ``user_id, friends``; ``short`` also has ``line_id``, and ``long`` a unique ``via``.
    """

    def __init__(self, long: DataFrame, short: DataFrame, block: int = 256) -> None:
        self.long, self.short, self.block = long, short, block
        self.entries = long.select("via", F.explode("friends").alias("user_id")).groupBy("via", "user_id").agg(F.count(F.lit(1)).alias("n"))
        places = self.entries.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("via", "n"))).alias("places"))
        places = stored(places, "long-list-friends")
        circles = stored(places.groupBy("places").agg(F.min("user_id").alias("circle")), "circles")
        self.members = stored(places.join(circles, "places").select("user_id", "circle"), "circle-members")
        parts = circles.select(F.explode("places").alias("_p"), "circle").select("_p.via", "circle", "_p.n")
        met = pairs_within_groups(parts.select("via", F.struct("circle", "n").alias("c")), "via", "c", block).select(
            F.col("x.circle").alias("a"), F.col("y.circle").alias("b"), (F.col("x.n") * F.col("y.n")).alias("mutual"))
        own = parts.select(F.col("circle").alias("a"), F.col("circle").alias("b"), (F.col("n") * F.col("n")).alias("mutual"))
        #: ``a, b, mutual``: how much a user of circle a shares with another user of circle b.
        self.met = stored(both_ways(met, "mutual").unionByName(own).groupBy("a", "b").agg(F.sum("mutual").alias("mutual")), "circles-met")

    def evidence(self) -> DataFrame:
        """``a, b, is_friend, n``: what long lists add to the pairs that short lists form.

        These are their friendships, their owners (``b`` null), users repeated in one, and what
        they add to each pair with a short list in common.
        """
        a, b = F.least("user_id", "f").alias("a"), F.greatest("user_id", "f").alias("b")
        marked = self.long.select("user_id", F.explode("friends").alias("f")).select(a, b, F.lit(True).alias("is_friend"), F.lit(0).cast("bigint").alias("n"))
        owners = self.long.select(F.col("user_id").alias("a"), F.lit(None).cast(self.long.schema["user_id"].dataType).alias("b"),
                                  F.lit(None).cast("boolean").alias("is_friend"), F.lit(0).cast("bigint").alias("n"))
        repeated = self.entries.where(F.col("n") > 1).select(F.col("user_id").alias("a"), F.col("user_id").alias("b"),
                                                             F.lit(False).alias("is_friend"), F.expr("n * (n - 1) div 2").alias("n"))
        listed = self.short.select(F.col("user_id").alias("owner"), "line_id", F.explode("friends").alias("user_id")).join(self.members, "user_id")
        lists = listed.groupBy("owner", "line_id").agg(F.collect_set(F.struct("user_id", "circle")).alias("people")).where(F.size("people") > 1)
        near = list_pairs(lists, "people", keep=[], key=["owner", "line_id"], block=self.block)
        near = near.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
        shared = near.select(F.col("x.user_id").alias("p"), F.col("y.user_id").alias("q"), F.col("x.circle").alias("a"), F.col("y.circle").alias("b")).join(self.met, ["a", "b"])
        added = shared.select(F.col("p").alias("a"), F.col("q").alias("b"), F.lit(False).alias("is_friend"), F.col("mutual").alias("n"))
        return marked.unionByName(owners).unionByName(repeated).unionByName(added)

    def candidates(self, k: int, order: Callable[[Column], Column]) -> DataFrame:
        """``user_id, candidate, mutual``: for each user in a long list, at least the ``k`` best by long lists alone.

        Friends are left out. So a user looks through as many more candidates as they have
        friends in long lists. Lists of candidates are made once for each circle and length.
        """
        pairs = self.short.select("user_id", "friends").unionByName(self.long.select("user_id", "friends")).select(
            F.col("user_id").alias("a"), F.explode("friends").alias("b"))
        known = self.members.select("user_id")
        friends = (pairs.join(known.withColumnRenamed("user_id", "a"), "a", "left_semi").join(known.withColumnRenamed("user_id", "b"), "b", "left_semi"))
        friends = stored(both_ways(friends).select(F.col("a").alias("user_id"), F.col("b").alias("candidate")).distinct(), "friends-in-long-lists")
        return best_members(self.members, self.met, friends, k, order)
