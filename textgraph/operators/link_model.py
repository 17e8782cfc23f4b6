"""A model of who becomes friends, learned from the friendships that exist.

Two people's shared friends do not depend on whether the two are friends themselves. So existing
friendships show how pairs look that become friends, and the candidates show how all open pairs
look. How much more often a kind of pair stands among the friendships than among the
candidates, times the number of friendships still to come, is its probability to become one.
The model is a logistic regression of friendship on the pair's features, whose odds are that ratio.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from textgraph.operators.graph import LONG_LIST, rank_candidates, symmetrize
from textgraph.operators.hubs import best_members, both_ways
from textgraph.operators.spread import join_hubs, pairs_within_groups
from textgraph.session import stored

#: What the model knows of a pair, as logarithms: the number of shared friends, the same with
#: each weighed by how few friends they have (mildly, strongly), and both users' friends.
FEATURES = ("shared", "rare", "rarest", "degrees")

#: Pairs whose features agree to this step are one row, with their number, when the model is fitted.
CELL = 0.2

#: Weight of the squared coefficients in the fit.
PENALTY = 1e-5


class FarPairs(NamedTuple):
    """The pairs who share only hubs, friends with long lists of their own, by the kinds of their two users.

    Users of one kind know the same hubs and have equally many friends, so all pairs of two kinds
    have the same features.
    """

    #: ``user_id, circle``: the kind of each user who knows a hub, named by its smallest user.
    members: DataFrame
    #: ``a, b, n, mutual`` and ``FEATURES`` of every two kinds a <= b with a hub in common, which have n pairs.
    #: Pairs who are friends or share other friends as well are still among them.
    kinds: DataFrame


def _friend_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("d"))


def _over_hubs(x: str, y: str) -> dict[str, Column]:
    """What the hubs that ``x`` and ``y`` share add to their sums, 0 if they share none."""
    shared = F.coalesce(F.array_intersect(f"{x}.hubs", f"{y}.hubs"), F.array().cast("array<struct<id:bigint,d:bigint>>"))

    def total(part):
        return F.aggregate(shared, F.lit(0.0), lambda s, hub: s + part(hub["d"].cast("double")))

    return {"mutual": F.size(shared).cast("bigint"), "rare": total(lambda d: 1 / F.log1p(d)), "rarest": total(lambda d: 1 / d)}


def _features(mutual: Column, rare: Column, rarest: Column, own: Column | int = 0) -> list[Column]:
    """``FEATURES`` of the users ``a`` and ``b`` from their sums over shared friends."""
    return [F.log(mutual).alias("shared"), F.log(rare).alias("rare"), F.log(rarest).alias("rarest"),
            (F.log(F.col("a.d") - own) + F.log(F.col("b.d") - own)).alias("degrees")]


def _near_pairs(edges: DataFrame, people: DataFrame, block: int, long_list: int | None) -> DataFrame:
    """``pair_features`` of the pairs who are friends or share a friend that is no hub.

    ``people`` has each user's ``id``, number of friends ``d`` and, if there are any, ``hubs``. Then
    ``over_hubs`` has the features that the pair would have by its shared hubs alone, null without any.
    """
    person = people.select("id", F.struct(*people.columns).alias("person"))
    ends = join_hubs(join_hubs(edges.select("u", "v"), person.select(F.col("id").alias("u"), F.col("person").alias("pu")), "u", "v"),
                     person.select(F.col("id").alias("v"), F.col("person").alias("pv")), "v", "u").select(F.col("pu").alias("u"), F.col("pv").alias("v"))
    via = F.col("u.d").cast("double")
    short = ends if long_list is None else ends.where(F.col("u.d") <= long_list)
    wedges = pairs_within_groups(short.select(F.struct("u.id", "u.d").alias("u"), "v"), "u", "v", block).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.lit(False).alias("is_friend"), F.lit(1).alias("one"),
        (1 / F.log1p(via)).alias("rare"), (1 / via).alias("rarest"))
    friends = ends.where(F.col("u.id") < F.col("v.id")).select(
        F.col("u").alias("a"), F.col("v").alias("b"), F.lit(True).alias("is_friend"), F.lit(0).alias("one"),
        F.lit(0.0).alias("rare"), F.lit(0.0).alias("rarest"))
    pairs = wedges.unionByName(friends).groupBy("a", "b").agg(
        F.bool_or("is_friend").alias("is_friend"), F.sum("one").alias("mutual"), F.sum("rare").alias("rare"), F.sum("rarest").alias("rarest"))
    alone = []
    if "hubs" in people.columns:
        hubs, alone = _over_hubs("a", "b"), ["over_hubs"]
        pairs = pairs.select("a", "b", "is_friend", *[(F.col(x) + hubs[x]).alias(x) for x in hubs],
                             F.when(hubs["mutual"] > 0, F.struct(*_features(**hubs))).alias("over_hubs"))
    return pairs.where(F.col("mutual") > 0).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), "is_friend", "mutual",
        *_features(F.col("mutual"), F.col("rare"), F.col("rarest"), F.col("is_friend").cast("int")), *alone)


def pair_features(edges: DataFrame, block: int = 256) -> DataFrame:
    """``a, b, is_friend, mutual`` and ``FEATURES`` of every pair a < b with a shared friend.

    ``edges`` holds distinct ``(u, v)`` rows in both directions. Each end carries its number of
    friends, so pairs need no join after they are formed. A friendship does not count in the
    numbers of friends of its own two ends.
    """
    return _near_pairs(edges, _friend_counts(edges), block, None)


def near_and_far_pairs(edges: DataFrame, block: int = 256, long_list: int = LONG_LIST) -> tuple[DataFrame, FarPairs | None]:
    """The same pairs as ``pair_features``, without forming those who share only hubs.

    A hub is a friend with over ``long_list`` friends; there are no far pairs without one. The near
    pairs are stored, as they are read several times.
    """
    counts = _friend_counts(edges)
    hubs = stored(counts.where(F.col("d") > long_list).withColumnRenamed("id", "u"), "hubs")
    if hubs.isEmpty():
        return stored(pair_features(edges, block), "pair-features"), None
    known = edges.join(hubs, "u").groupBy(F.col("v").alias("id")).agg(F.sort_array(F.collect_list(F.struct(F.col("u").alias("id"), "d"))).alias("hubs"))
    people = stored(counts.join(known, "id", "left"), "people")
    near = stored(_near_pairs(edges, people, block, long_list), "pair-features")
    fans = people.where(F.col("hubs").isNotNull())
    kinds = stored(fans.groupBy("hubs", "d").agg(F.min("id").alias("circle"), F.count(F.lit(1)).alias("members")), "kinds")
    members = stored(fans.join(kinds, ["hubs", "d"]).select(F.col("id").alias("user_id"), "circle"), "kind-members")
    kind = F.struct("circle", "d", "hubs", "members").alias("kind")
    met = pairs_within_groups(kinds.select(F.explode("hubs.id").alias("hub"), kind), "hub", "kind", block)
    met = met.where(F.array_intersect("x.hubs", "y.hubs")[0]["id"] == F.col("hub"))  # once, however many hubs they share
    pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), (F.col("x.members") * F.col("y.members")).alias("n"))
    own = kinds.where("members > 1").select(kind).select(F.col("kind").alias("a"), F.col("kind").alias("b"), F.expr("kind.members * (kind.members - 1) div 2").alias("n"))
    shared = _over_hubs("a", "b")
    far = pairs.unionByName(own).select(F.col("a.circle").alias("a"), F.col("b.circle").alias("b"), "n", shared["mutual"].alias("mutual"), *_features(**shared))
    return near, FarPairs(members, stored(far, "kinds-met"))


def _terms(centres: Row) -> list[Column]:
    """The features as distances from ``centres``, their squares and their products."""
    near = [F.col(x) - centres[x] for x in FEATURES]
    return near + [x * y for i, x in enumerate(near) for y in near[i:]]


def fit_friendship_model(pairs: DataFrame, to_come: float, far: FarPairs | None = None) -> Column:
    """The probability, as an expression over ``pair_features``, that a candidate pair becomes friends.

    ``to_come`` is the number of friendships expected for each existing one. All pairs take part:
    they are first counted in cells of like features, and the model is fitted to the cells. Without
    any friendship or any candidate to compare, the probability is 0.
    """
    weight = F.when(F.col("is_friend"), to_come).otherwise(1.0)
    cell = ["is_friend", *[F.round(F.col(x) / CELL).alias(f"{x}_cell") for x in FEATURES]]
    if far is None:
        cells = pairs.groupBy(*cell).agg(F.sum(weight).alias("weight"), *[F.avg(x).alias(x) for x in FEATURES])
    else:  # near pairs are taken out of the kinds that they are counted in
        again = pairs.where(F.col("over_hubs").isNotNull()).select(F.lit(False).alias("is_friend"), "over_hubs.*", F.lit(-1).cast("bigint").alias("n"))
        counted = (pairs.select("is_friend", *FEATURES, F.lit(1).cast("bigint").alias("n")).unionByName(again)
                   .unionByName(far.kinds.select(F.lit(False).alias("is_friend"), *FEATURES, "n")))
        cells = (counted.groupBy(*cell).agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(x)).alias(x) for x in FEATURES]).where(F.col("n") > 0)
                 .select("is_friend", (F.col("n") * weight).alias("weight"), *[(F.col(x) / F.col("n")).alias(x) for x in FEATURES]))
    cells = cells.cache()
    centres = cells.agg(F.count_distinct("is_friend").alias("kinds"), *[F.avg(x).alias(x) for x in FEATURES]).first()
    if centres.kinds < 2:
        return F.lit(0.0)
    terms = _terms(centres)
    names = [f"term{i}" for i in range(len(terms))]
    rows = cells.select(F.col("is_friend").cast("double").alias("label"), "weight", *[t.alias(n) for t, n in zip(terms, names)])
    model = LogisticRegression(weightCol="weight", regParam=PENALTY).fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    cells.unpersist()
    log_odds = F.lit(float(model.intercept))
    for coefficient, term in zip(model.coefficients, terms):
        log_odds = log_odds + float(coefficient) * term
    return F.least(F.exp(log_odds), F.lit(1.0))


def rank_open_pairs(pairs: DataFrame, score: Column, k: int = 10, far: FarPairs | None = None) -> DataFrame:
    """``user_id, rank, candidate, score``: each user's ``k`` best of those who are no friends yet, ties by smaller id."""
    scored = symmetrize(pairs.where(~F.col("is_friend")).select("a", "b", score.alias("mutual")))
    if far is not None:
        met = far.kinds.select("a", "b", score.alias("mutual"))
        met = both_ways(met.where("a != b"), "mutual").unionByName(met.where("a = b"))
        near = both_ways(pairs.where(F.col("over_hubs").isNotNull())).toDF("user_id", "candidate")
        scored = scored.unionByName(best_members(far.members, stored(met, "kinds-scored"), near, k))
    return rank_candidates(scored, k).withColumnRenamed("mutual", "score")


def recommend_likely_friends(pairs: DataFrame, to_come: float, k: int = 10, far: FarPairs | None = None) -> DataFrame:
    """``user_id, rank, candidate, score``: each user's ``k`` likeliest new friends, ties by smaller id.

    ``pairs`` are the ``pair_features`` of the graph, best stored, as they are read twice, or
    with ``far`` the two parts of ``near_and_far_pairs``.
    """
    return rank_open_pairs(pairs, fit_friendship_model(pairs, to_come, far), k, far)


def count_hits(ranked: DataFrame, hidden: DataFrame) -> int:
    """How many of the ranked candidates are among the ``hidden`` friendships, ``(u, v)`` in both directions."""
    return ranked.join(hidden.select(F.col("u").alias("user_id"), F.col("v").alias("candidate")), ["user_id", "candidate"], "left_semi").count()
