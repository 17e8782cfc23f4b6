"""Friend recommendation as Spark operators.

The plan: friend lists -> friendship markers and wedges (two friends of one user, with
that user as the link) -> one aggregation per unordered pair that both counts wedges and
detects friendship -> both directions of every unblocked pair -> per-user top-k with a
window (Spark applies a partial group limit before the shuffle) -> one ordered list per
user -> every known user, with an empty list when nothing was found.

Ids are BIGINT by default; the same operators work on STRING ids when an ``order``
expression for candidates is given (see ``textgraph.functions.ids.id_sort_key``).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.operators.hubs import LongLists
from textgraph.operators.spread import list_tiles, tile_pairs
from textgraph.session import stored

#: Lists with more friends are not paired with themselves when only the best candidates are wanted.
LONG_LIST = 1024


def _natural(c: Column) -> Column:
    return c


def friend_tiles(adj: DataFrame, block: int = 256) -> DataFrame:
    """The friend lists cut into tiles once; markers, wedges and users all derive from them,
    so the lists are parsed and shuffled a single time."""
    return list_tiles(adj, "friends", keep=["line_id", "user_id"], key=["line_id"], block=block)


def friendships(adj: DataFrame) -> DataFrame:
    """Canonical unordered pairs {user, friend} with the number of list entries asserting each."""
    f = adj.select("user_id", F.explode("friends").alias("f"))
    return (f.select(F.least("user_id", "f").alias("a"), F.greatest("user_id", "f").alias("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("entries")))


def wedges(adj: DataFrame, block: int = 256) -> DataFrame:
    """Wedges grouped by (a, b, via) with their multiplicity ``n``.

    Repeats are counted in the lists, before pairs are formed. Only two friends who are both in several
    lists of one user can meet more than once, so all other pairs are final without a shuffle.
    """
    lists = stored(adj.select(F.monotonically_increasing_id().alias("line_id"), "user_id", "friends"), "friend-lists")
    entries = lists.select("user_id", "line_id", F.explode("friends").alias("f")).groupBy("user_id", "line_id", "f").agg(F.count(F.lit(1)).alias("n"))
    again = F.count(F.lit(1)).over(Window.partitionBy("user_id", "f")) > 1
    entries = stored(entries.withColumn("again", again), "friend-entries")

    def pairs(some: DataFrame) -> DataFrame:
        members = some.groupBy("user_id", "line_id").agg(F.collect_list(F.struct("f", "n", "again")).alias("members"))
        tiles = list_tiles(members, "members", keep=["user_id"], key=["user_id", "line_id"], block=block)
        return tile_pairs(tiles, ["user_id"], block)

    def wedge(n: Column) -> list[Column]:
        return [F.least("x.f", "y.f").alias("a"), F.greatest("x.f", "y.f").alias("b"), F.col("user_id").alias("via"), n.alias("n")]

    times = F.col("x.n") * F.col("y.n")
    single = pairs(entries).where(~(F.col("x.again") & F.col("y.again"))).select(wedge(times))
    several = pairs(entries.where("again")).select(wedge(times)).groupBy("a", "b", "via").agg(F.sum("n").alias("n"))
    own = (entries.where("n > 1").groupBy(F.col("f").alias("a"), F.col("f").alias("b"), F.col("user_id").alias("via"))
           .agg(F.sum(F.expr("n * (n - 1) div 2")).alias("n")))
    return single.unionByName(several).unionByName(own)


def evidence_rows(tiles: DataFrame, id_type, block: int = 256) -> DataFrame:
    """Friendship markers, wedges and list owners from one pass over the tiles.

    Each entry x of a diagonal tile gets one extra, empty partner: that row is the
    marker {owner, x}. An empty list gives one row without entries: its owner. So the
    tiles are read by a single generator chain, and the lists are parsed and shuffled
    once. Output ``a, b, via, is_friend``: markers (true, via null), wedges (false, via
    the list owner), owners (b null).
    """
    diagonal = F.col("_right").isNull()
    firsts = tiles.select("user_id", "_left", "_right", F.posexplode_outer("_left").alias("_i", "x"))
    none = F.array(F.lit(None).cast(id_type))
    partners = F.when(diagonal, F.concat(none, F.slice(F.col("_left"), F.coalesce(F.col("_i"), F.lit(0)) + 2, F.size("_left")))) \
        .otherwise(F.col("_right"))
    rows = firsts.select("user_id", "x", F.explode(partners).alias("y"))
    x, y, u = F.col("x"), F.col("y"), F.col("user_id")
    marker = x.isNotNull() & y.isNull()
    return rows.select(
        F.when(x.isNull(), u).when(marker, F.least(u, x)).otherwise(F.least(x, y)).alias("a"),
        F.when(x.isNull(), F.lit(None).cast(id_type)).when(marker, F.greatest(u, x)).otherwise(F.greatest(x, y))
         .alias("b"),
        F.when(x.isNotNull() & y.isNotNull(), u).alias("via"),
        F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(marker).alias("is_friend"))


def pair_evidence(adj: DataFrame, block: int = 256, tiles: DataFrame | None = None) -> DataFrame:
    """Bag union of friendship markers and wedges: ``a, b, via, is_friend`` (via null for markers)."""
    tiles = friend_tiles(adj, block) if tiles is None else tiles
    rows = evidence_rows(tiles, adj.schema["user_id"].dataType, block)
    return rows.where(F.col("b").isNotNull()).select("a", "b", "via", "is_friend")


def count_evidence(evidence: DataFrame) -> DataFrame:
    """Mutual-friend count per pair never marked as friends: ``a, b, mutual`` (mutual > 0).

    Counting and the friendship check share one aggregation keyed by the pair, so the
    anti join costs no extra shuffle; partial aggregation combines repeats map-side.
    """
    return (evidence.groupBy("a", "b")
            .agg(F.count_if(~F.col("is_friend")).alias("mutual"), F.bool_or("is_friend").alias("_blocked"))
            .where(~F.col("_blocked") & (F.col("mutual") > 0))
            .select("a", "b", "mutual"))


def exclude_friends(pairs: DataFrame, friends: DataFrame) -> DataFrame:
    """Drop pairs (a, b) that are friends, whichever side listed the other.

    Both frames hold canonical pairs (a <= b). This is the stand-alone anti join; the
    recommendation plan fuses it into ``count_evidence`` instead.
    """
    return pairs.join(friends.select("a", "b"), ["a", "b"], "left_anti")


def merge_scores(*scores: DataFrame) -> DataFrame:
    """Sum ``mutual`` per (user_id, candidate) over several score tables (a bag union)."""
    union = scores[0].select("user_id", "candidate", "mutual")
    for s in scores[1:]:
        union = union.unionByName(s.select("user_id", "candidate", "mutual"))
    return union.groupBy("user_id", "candidate").agg(F.sum("mutual").alias("mutual"))


def order_by_id(df: DataFrame, col: str = "user_id") -> DataFrame:
    """Global order by id: numbers for BIGINT ids; digits-first by value for text ids."""
    from textgraph.functions.ids import id_sort_key
    c = F.col(col)
    key = id_sort_key(c) if str(df.schema[col].dataType) == "StringType()" else c
    return df.orderBy(key)


def mutual_counts(adj: DataFrame, block: int = 256, tiles: DataFrame | None = None) -> DataFrame:
    """Wedge count of every unblocked pair that shares at least one friend."""
    tiles = friend_tiles(adj, block) if tiles is None else tiles
    rows = evidence_rows(tiles, adj.schema["user_id"].dataType, block)
    return count_evidence(rows.where(F.col("b").isNotNull()).drop("via"))


def symmetrize(pairs: DataFrame, score: str = "mutual") -> DataFrame:
    """``(a, b, n)`` to a row per direction, ``user_id, candidate, n``; a self pair gives one row."""
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("c")))) \
            .otherwise(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("c")),
                               F.struct(F.col("b").alias("u"), F.col("a").alias("c"))))
    return (pairs.select(F.explode(both).alias("_p"), score)
            .select(F.col("_p.u").alias("user_id"), F.col("_p.c").alias("candidate"), score))


def candidate_scores(adj: DataFrame, block: int = 256, tiles: DataFrame | None = None) -> DataFrame:
    """Every user's full candidate list with scores, in long form."""
    return symmetrize(mutual_counts(adj, block, tiles))


def rank_candidates(scores: DataFrame, k: int | None = None,
                    order: Callable[[Column], Column] = _natural) -> DataFrame:
    """Rank each user's candidates by score descending, then id; keep ranks <= k if given."""
    w = Window.partitionBy("user_id").orderBy(F.desc("mutual"), order(F.col("candidate")).asc())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "candidate", "mutual")


def chosen_scores(adj: DataFrame, chosen: DataFrame) -> DataFrame:
    """``candidate_scores`` of the users in ``chosen`` alone, a short table of ``user_id``.

    Each list is paired only with the chosen users in it, never with itself, so a list of
    any length costs its length. A wedge counts twice until the sum, as a user repeated in
    a list meets itself from both places.
    """
    ids = F.broadcast(chosen.agg(F.collect_set("user_id").alias("_chosen")))
    people = F.array_append("friends", F.col("user_id"))
    lists = adj.crossJoin(ids).select(F.col("user_id").alias("via"), "friends", F.explode(F.array_intersect(people, F.col("_chosen"))).alias("user_id"))
    times = F.size("friends") - F.size(F.array_remove("friends", F.col("user_id")))
    rows = lists.withColumn("_n", times).select("user_id", "via", "_n", F.posexplode(F.array_prepend("friends", F.col("via"))).alias("_i", "candidate"))
    owner, n = F.col("_i") == 0, F.col("_n").cast("bigint")
    halves = F.when(owner, 0).when(F.col("candidate") == F.col("user_id"), F.greatest(n - 1, F.lit(0))).otherwise(2 * n)
    return (rows.select("user_id", "candidate", halves.alias("_halves"), F.when(owner, n > 0).otherwise(F.col("via") == F.col("user_id")).alias("_friends"))
            .groupBy("user_id", "candidate").agg(F.expr("sum(_halves) div 2").alias("mutual"), F.bool_or("_friends").alias("_blocked"))
            .where(~F.col("_blocked") & (F.col("mutual") > 0)).select("user_id", "candidate", "mutual"))


def top_candidates(adj: DataFrame, k: int = 10, block: int = 256, only: DataFrame | None = None, long_list: int = LONG_LIST) -> DataFrame:
    """Each user's ``k`` best candidates with rank and score; with ``only``, those of its few users."""
    if only is not None:
        return rank_candidates(chosen_scores(adj, only), k)
    ranked = best_candidates(adj, k, block, long_list=long_list)
    return ranked.where(F.col("candidate").isNotNull()).select("user_id", F.col("rank").cast("int").alias("rank"), "candidate", "mutual")


def collect_ranked(ranked: DataFrame, with_scores: bool = False) -> DataFrame:
    """One list per user in rank order: ``recommendations`` or ``candidates`` (with scores)."""
    items = F.array_sort(F.collect_list(F.struct("rank", "candidate", "mutual")))
    if with_scores:
        return ranked.groupBy("user_id").agg(
            F.transform(items, lambda s: F.struct(s["candidate"].alias("candidate"),
                                                  s["mutual"].alias("mutual"))).alias("candidates"))
    return ranked.groupBy("user_id").agg(F.transform(items, lambda s: s["candidate"]).alias("recommendations"))


def all_users(adj: DataFrame) -> DataFrame:
    """Every id that owns a list or appears in one, once."""
    return (adj.select(F.explode(F.concat(F.array("user_id"), "friends")).alias("user_id"))
            .select("user_id").distinct())


def with_all_users(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Every user with their list; users without candidates get an empty array."""
    elem = recs.schema["recommendations"].dataType
    return (users.join(recs, "user_id", "left")
            .select("user_id", F.coalesce("recommendations", F.array().cast(elem)).alias("recommendations")))


def recommend_friends(adj: DataFrame, k: int = 10, block: int = 256,
                      order: Callable[[Column], Column] = _natural, only: DataFrame | None = None,
                      long_list: int = LONG_LIST) -> DataFrame:
    """For every user, up to ``k`` non-friends ranked by mutual friends: ``user_id, recommendations``.

    One aggregation per pair counts wedges and detects friendship; its rows then emit
    both directions of every candidate pair and, from friend pairs and list owners, a
    row for every known user. A single window per user (with Spark's partial group
    limit before the shuffle) ranks them, so the user universe needs no separate
    distinct and join. With ``only``, a short table of ``user_id``, just its users get a row,
    and only pairs with one of them are formed.
    """
    if only is not None:
        recs = collect_ranked(rank_candidates(chosen_scores(adj, only), k, order))
        return with_all_users(recs, only.select("user_id").distinct())
    return _ranked_lists(best_candidates(adj, k, block, order, long_list))


def best_candidates(adj: DataFrame, k: int = 10, block: int = 256, order: Callable[[Column], Column] = _natural,
                    long_list: int = LONG_LIST) -> DataFrame:
    """``user_id, candidate, mutual, rank``: each user's ``k`` best; a user with fewer also has a row without candidate.

    Lists of more than ``long_list`` friends are not paired with themselves: see ``LongLists``.
    """
    is_long = F.size("friends") > long_list
    long = stored(adj.where(is_long).select(F.monotonically_increasing_id().alias("via"), "user_id", "friends"), "long-lists")
    some_long = not long.isEmpty()
    short = stored(adj.where(~is_long), "short-lists") if some_long else adj
    rows = evidence_rows(friend_tiles(short, block), adj.schema["user_id"].dataType, block)
    blocked = F.bool_or("is_friend").alias("_blocked")
    if not some_long:
        return rank_pairs(rows.groupBy("a", "b").agg(F.count_if(F.col("is_friend") == F.lit(False)).alias("mutual"), blocked), k, order)
    lists = LongLists(long, short, block)
    counted = rows.select("a", "b", "is_friend", (F.col("is_friend") == F.lit(False)).cast("bigint").alias("n")).unionByName(lists.evidence())
    near = rank_pairs(counted.groupBy("a", "b").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("mutual"), blocked), k, order)
    # A pair that both know has its whole count among the near ones, so the larger count is right.
    either = near.drop("rank").unionByName(lists.candidates(k, order)).groupBy("user_id", "candidate").agg(F.max("mutual").alias("mutual"))
    return _first_ranks(either, k, order)


def recommend_from_pairs(pairs: DataFrame, k: int = 10, order: Callable[[Column], Column] = _natural,
                         only: DataFrame | None = None) -> DataFrame:
    """``user_id, recommendations`` from the pairs that ``rank_pairs`` takes."""
    return _ranked_lists(rank_pairs(pairs, k, order, only))


def rank_pairs(pairs: DataFrame, k: int = 10, order: Callable[[Column], Column] = _natural,
               only: DataFrame | None = None) -> DataFrame:
    """Each user's ``k`` best candidates from one row per pair: ``a, b, mutual, _blocked``.

    Friends are blocked pairs, and a list owner is a row whose ``b`` is null. With ``only``,
    a table of distinct ``user_id``, just those users are ranked.
    """
    id_type = pairs.schema["a"].dataType
    a, b, m = F.col("a"), F.col("b"), F.col("mutual")

    def entry(user, cand, score):
        return F.struct(user.alias("user_id"), cand.alias("candidate"), score.alias("mutual"))

    nothing_id = F.lit(None).cast(id_type)
    nothing_n = F.lit(None).cast("bigint")
    emitted = (F.when(b.isNull(), F.array(entry(a, nothing_id, nothing_n)))
               .when(F.col("_blocked"), F.array(entry(a, nothing_id, nothing_n), entry(b, nothing_id, nothing_n)))
               .when((m > 0) & (a == b), F.array(entry(a, b, m)))
               .when(m > 0, F.array(entry(a, b, m), entry(b, a, m))))
    scored = pairs.select(F.explode(emitted).alias("_e")).select("_e.*")
    if only is not None:
        scored = scored.join(only, "user_id", "left_semi")
    return _first_ranks(scored, k, order)


def _first_ranks(scored: DataFrame, k: int, order: Callable[[Column], Column]) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("mutual").desc_nulls_last(),
                                              order(F.col("candidate")).asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _ranked_lists(ranked: DataFrame) -> DataFrame:
    items = F.array_sort(F.collect_list(F.when(F.col("candidate").isNotNull(),
                                               F.struct("rank", "candidate"))))
    return ranked.groupBy("user_id").agg(F.transform(items, lambda s: s["candidate"]).alias("recommendations"))


def graph_profile(lines: DataFrame, adj: DataFrame, block: int = 256) -> DataFrame:
    """One row: input lines, parsed rows, evidence rows, users with candidates, all users."""
    entries = F.size("friends").cast("bigint")
    parsed = adj.agg(F.count(F.lit(1)).alias("parsed_rows"),
                     F.coalesce(F.sum((entries * (entries + 1) / 2).cast("bigint")),
                                F.lit(0)).cast("bigint").alias("evidence_rows"))
    inputs = lines.agg(F.count(F.lit(1)).alias("input_lines"))
    with_cands = candidate_scores(adj, block).select("user_id").distinct() \
        .agg(F.count(F.lit(1)).alias("users_with_candidates"))
    total = all_users(adj).agg(F.count(F.lit(1)).alias("total_users"))
    cols = ["input_lines", "parsed_rows", "evidence_rows", "users_with_candidates", "total_users"]
    parts = inputs.unionByName(parsed, allowMissingColumns=True) \
        .unionByName(with_cands, allowMissingColumns=True).unionByName(total, allowMissingColumns=True)
    return parts.agg(*[F.max(c).cast("bigint").alias(c) for c in cols])
