"""Analytics on the undirected friendship graph derived from friend lists.

The clean graph joins x and y when any list of x names y or any list of y names x,
without self loops, stored as distinct directed rows ``(u, v)`` in both directions.
Pair generation for hubs goes through ``pairs_within_groups``, which never collects a
hub's neighbours into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.ids import hash_bucket, pair_key
from textgraph.operators.graph import LONG_LIST, top_candidates
from textgraph.operators.spread import join_hubs, keep_where, list_pairs, pairs_within_groups
from textgraph.session import checkpoint_dir, stored


def listed_pairs(adj: DataFrame) -> DataFrame:
    """Distinct directed (user_id, friend_id) as listed, without self entries."""
    return (adj.select("user_id", F.explode("friends").alias("friend_id"))
            .where(F.col("user_id") != F.col("friend_id")).select("user_id", "friend_id").distinct())


def undirected_edges(adj: DataFrame) -> DataFrame:
    """The clean graph as distinct ``(u, v)`` rows in both directions."""
    listed = adj.select(F.col("user_id").alias("u"), F.explode("friends").alias("v")) \
        .where(F.col("u") != F.col("v"))
    both = listed.select(F.explode(F.array(F.struct(F.col("u").alias("u"), F.col("v").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e"))
    return both.select("e.u", "e.v").select("u", "v").distinct()


def one_sided_edges(adj: DataFrame) -> DataFrame:
    """Listed (user, friend) pairs whose friend never lists the user back."""
    listed = listed_pairs(adj)
    back = listed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return listed.join(back, ["user_id", "friend_id"], "left_anti")


def clean_adjacency(edges: DataFrame, users: DataFrame) -> DataFrame:
    """One sorted, deduplicated, mutual friend list per user; empty when isolated."""
    lists = edges.groupBy(F.col("u").alias("user_id")).agg(F.sort_array(F.collect_list("v")).alias("friends"))
    return (users.join(lists, "user_id", "left")
            .select("user_id", F.coalesce("friends", F.array().cast("array<bigint>")).alias("friends")))


def listed_degree(adj: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, degree, lines``: distinct listed ids other than the user, and parsed rows."""
    deg = listed_pairs(adj).groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    lines = adj.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"))
    return (users.join(deg, "user_id", "left").join(lines, "user_id", "left")
            .select("user_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("users"))


def top_connected(degrees: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most listed friends, ranked by degree desc then id."""
    top = degrees.orderBy(F.desc("degree"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("degree"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "degree", "lines")


def triangle_counts(edges: DataFrame, users: DataFrame, block: int = 256) -> DataFrame:
    """Per user: clean degree and the number of triangles through it.

    Edges are oriented from lower to higher (degree, id), so every triangle is found
    once, from its lowest vertex. Under that order a vertex with out-degree d has d
    neighbours of degree at least d, so d*d <= 2m: each out-list is bounded by
    sqrt(2m) and may be collected. The lists are tiled like friend lists, their pairs
    spread over tasks and checked against the edge set.
    """
    deg = edges.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    du = deg.select(F.col("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("u").alias("v"), F.col("d").alias("dv"))
    oriented = (join_hubs(join_hubs(edges, du, "u", "v"), dv, "v", "u")
                .where((F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v"))))
                .select("u", "v"))
    out_lists = oriented.groupBy("u").agg(F.collect_list("v").alias("out"))
    wedge = list_pairs(out_lists, "out", keep=["u"], key=["u"], block=block)
    canon = keep_where(edges, F.col("u") < F.col("v")).select(F.col("u").alias("a"), F.col("v").alias("b"))
    closed = (wedge.select("u", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
              .join(canon, ["a", "b"]))
    per_user = (closed.select(F.explode(F.array("u", "a", "b")).alias("user_id"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))
    return (users.join(deg.select(F.col("u").alias("user_id"), "d"), "user_id", "left")
            .join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("d", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def two_hop_reach(edges: DataFrame, users: DataFrame, block: int = 256, hub: int = 256) -> DataFrame:
    """Per user, the exact number of ids at distance exactly two.

    Pairs of friends of everyone with up to ``hub`` friends are generated in tiles and meet
    the edges in one aggregation per pair (partial aggregation first), which both removes
    repeats and drops pairs that are edges; the rest are counted from both ends. Pairs that
    share a friend with more friends, a hub, are never formed: ``_reach_over_hubs`` counts them.
    """
    hubs = edges.groupBy("u").agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") > hub).select("u")
    known = stored(edges.join(hubs, "u", "left_semi").groupBy(F.col("v").alias("user_id")).agg(F.sort_array(F.collect_list("u")).alias("hubs")), "hub-friends")
    ends = edges.join(hubs, "u", "left_anti").join(known.withColumnRenamed("user_id", "v"), "v", "left").select("u", F.struct("v", "hubs").alias("v"))
    pairs = (pairs_within_groups(ends, "u", "v", block).where(~F.coalesce(F.arrays_overlap("x.hubs", "y.hubs"), F.lit(False)))
             .select(F.least("x.v", "y.v").alias("a"), F.greatest("x.v", "y.v").alias("b"), F.lit(False).alias("is_edge")))
    linked = keep_where(edges, F.col("u") < F.col("v")).select(
        F.col("u").alias("a"), F.col("v").alias("b"), F.lit(True).alias("is_edge"))
    far = (pairs.unionByName(linked).groupBy("a", "b").agg(F.bool_or("is_edge").alias("_edge"))
           .where(~F.col("_edge")))
    counted = far.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("reach"))
    per_user = counted.unionByName(_reach_over_hubs(edges, known, block)).groupBy("user_id").agg(F.sum("reach").alias("reach"))
    return (users.join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach")))


def _reach_over_hubs(edges: DataFrame, known: DataFrame, block: int) -> DataFrame:
    """``user_id, reach``: how many ids that are no friends share a hub with each user of ``known``.

    ``known`` has the sorted ``hubs`` that a user is friends with. Users with the same hubs are
    one circle, and only circles are paired. Everyone in circles that share a hub with the
    user's is within reach, less the user and those who are friends already.
    """
    circles = stored(known.groupBy("hubs").agg(F.min("user_id").alias("circle"), F.count(F.lit(1)).alias("members")), "circles")
    met = pairs_within_groups(circles.select(F.explode("hubs").alias("hub"), "circle"), "hub", "circle", block)
    met = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    both = met.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select(F.col("p.a").alias("to"), F.col("p.b").alias("circle"))
    sizes = circles.select("circle", "members")
    within = (join_hubs(both, sizes, "circle", "to").select(F.col("to").alias("circle"), "members").unionByName(sizes)
              .groupBy("circle").agg(F.sum("members").alias("within")))
    all_met = known.join(circles.join(within, "circle").select("hubs", "within"), "hubs").select("user_id", (F.col("within") - 1).alias("reach"))
    mine, theirs = known.select(F.col("user_id").alias("u"), "hubs"), known.select(F.col("user_id").alias("v"), F.col("hubs").alias("theirs"))
    friends = edges.join(mine, "u").join(theirs, "v").where(F.arrays_overlap("hubs", "theirs")).select(F.col("u").alias("user_id"), F.lit(-1).cast("bigint").alias("reach"))
    return all_met.unionByName(friends)


def degrees_of_separation(edges: DataFrame, users: DataFrame, steps: int = 6, precision: int = 11) -> DataFrame:
    """``steps, pairs, share``: how many pairs of users are within 1 to ``steps`` steps of friendship.

    Every user keeps a sketch of the people within reach, and each step merges the sketches
    of its friends into it, so a step costs one pass over the friendships however many
    people are reached. Sketches have 2^``precision`` cells, for a standard error of about
    2.3% at 11. One step is exact. ``share`` is the part of all pairs of users, null if there are none.
    """
    spark = edges.sparkSession
    total = users.count()
    all_pairs = total * (total - 1) / 2
    pairs = [edges.count() / 2]
    reach = edges.select("u").distinct().groupBy("u").agg(F.hll_sketch_agg("u", F.lit(precision)).alias("near"))
    with_self = edges.select("u", "v").unionByName(edges.select("u", F.col("u").alias("v")).distinct())
    for step in range(1, steps + 1 if pairs[0] else 1):
        reach = stored(join_hubs(with_self, reach.withColumnRenamed("u", "v"), "v", "u").groupBy("u").agg(F.hll_union_agg("near").alias("near")), "reach")
        if step > 1:
            found = reach.agg(F.sum(F.hll_sketch_estimate("near") - 1)).first()[0] / 2
            pairs.append(float(min(max(found, pairs[-1]), all_pairs)))  # estimates may waver, reach only grows
    pairs += pairs[-1:] * (steps - len(pairs))
    rows = [(i + 1, n, n / all_pairs if all_pairs else None) for i, n in enumerate(pairs)]
    return spark.createDataFrame(rows, "steps INT, pairs DOUBLE, share DOUBLE")


def hidden_friendship(parts: int = 10) -> Column:
    """Whether an edge ``(u, v)`` is among the one in ``parts`` that a test of recommendations hides."""
    return hash_bucket(pair_key("u", "v"), parts) == 0


def backtest_recommendations(edges: DataFrame, k: int = 10, parts: int = 10, block: int = 256, long_list: int = LONG_LIST) -> DataFrame:
    """``k, recommended, hits, precision, recall``: how well recommendations foresee hidden friendships.

    One friendship in ``parts``, chosen by a hash of its pair key, is hidden. The rest of the
    graph gives every user's ``k`` best non-neighbours by shared neighbours; a hit is one
    that is a hidden friend. Row k counts the recommendations at ranks 1 to k, and a ratio
    is null if there is nothing to divide by.
    """
    hidden = hidden_friendship(parts)
    known = edges.where(~hidden)
    lists = known.groupBy(F.col("u").alias("user_id")).agg(F.collect_list("v").alias("friends")).withColumn("line_id", F.col("user_id"))
    ranked = top_candidates(lists, k, block, long_list=long_list)
    sought = edges.where(hidden).select(F.col("u").alias("user_id"), F.col("v").alias("candidate"), F.lit(1).alias("hit"))
    by_rank = (ranked.join(sought, ["user_id", "candidate"], "left").groupBy("rank")
               .agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits")))
    none = edges.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("rank"), F.lit(0).alias("recommended"), F.lit(0).alias("hits"))
    return (by_rank.unionByName(none).select(F.explode(F.sequence("rank", F.lit(k))).alias("k"), "recommended", "hits")
            .groupBy("k").agg(F.sum("recommended").alias("recommended"), F.sum("hits").alias("hits"))
            .withColumn("_sought", edges.where(hidden).agg(F.count(F.lit(1))).scalar())
            .select("k", "recommended", "hits", F.try_divide("hits", "recommended").alias("precision"),
                    F.try_divide("hits", "_sought").alias("recall")))


def connected_components(edges: DataFrame, users: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``user_id, component, size`` with component = smallest id of the connected group.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which
    converge in a logarithmic number of rounds; each round is a few aggregations and
    joins keyed by vertex. Every round's edge set is checkpointed to the shared
    checkpoint folder, which cuts the lineage and survives lost executors.
    """
    checkpoint_dir(edges.sparkSession)
    cur = edges.where(F.col("u") != F.col("v")).select("u", "v").distinct().checkpoint()
    cur_count = cur.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(cur)).checkpoint()
        nxt_count = nxt.count()
        # Both are sets: equal sizes and nothing new means the edge set is stable.
        stable = nxt_count == cur_count and nxt.exceptAll(cur).isEmpty()
        cur, cur_count = nxt, nxt_count
        if stable:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    label = (cur.select(F.explode(F.array(
        F.struct(F.col("u").alias("n"), F.least("u", "v").alias("m")),
        F.struct(F.col("v").alias("n"), F.least("u", "v").alias("m")))).alias("e"))
        .groupBy(F.col("e.n").alias("user_id")).agg(F.min("e.m").alias("component")))
    labelled = (users.join(label, "user_id", "left")
                .select("user_id", F.coalesce("component", "user_id").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_hubs(labelled, sizes, "component", "user_id").select("user_id", "component", F.col("size").cast("bigint"))


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    m = sym.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return (join_hubs(sym, m, "u", "v").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = join_hubs(oriented, m, "u", "v").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(centre).distinct()
