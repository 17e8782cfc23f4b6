"""The recommendation job's intermediate stages as table operators.

map: friend lists -> pair evidence with text pair keys; count: evidence -> mutual
counts of non-friend pairs; shard: counts -> reproducible hash buckets; reduce:
pair counts -> full scored candidate lists; merge: partial scored lists -> top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.functions.ids import hash_bucket, pair_key
from textgraph.operators import graph as G


def evidence_items(adj: DataFrame, block: int = 256) -> DataFrame:
    """Every evidence item of the map stage: ``pair_key, marker`` (repeats kept).

    A friendship gives the key of user and friend with marker '-1'; a wedge gives the
    key of the two friends with the owner's id as marker. Keys order ids as text.
    """
    rows = G.pair_evidence(adj, block)
    return rows.select(pair_key("a", "b").alias("pair_key"),
                       F.when(F.col("is_friend"), F.lit("-1")).otherwise(F.col("via").cast("string")).alias("marker"))


def evidence_map(adj: DataFrame, block: int = 256) -> DataFrame:
    """The items of ``evidence_items`` by (pair_key, marker), with their number ``n``."""
    links = G.wedges(adj, block).select(pair_key("a", "b").alias("pair_key"), F.col("via").cast("string").alias("marker"), "n")
    return links.unionByName(G.friendships(adj).select(pair_key("a", "b").alias("pair_key"), F.lit("-1").alias("marker"), F.col("entries").alias("n")))


def count_pair_evidence(evidence: DataFrame) -> DataFrame:
    """``a, b, mutual`` from parsed evidence: pairs never marked '-1', count > 0."""
    return G.count_evidence(evidence.select("a", "b", "is_friend"))


def pair_count_shards(counts: DataFrame, buckets: int = 6) -> DataFrame:
    """``pair_key, mutual, bucket`` with the text key's reproducible MD5 bucket."""
    key = pair_key("a", "b")
    return counts.select(key.alias("pair_key"), "mutual", hash_bucket(key, buckets).alias("bucket"))


def bucket_profile(shards: DataFrame, buckets: int = 6) -> DataFrame:
    """Pairs and written bytes per bucket, every bucket 0..n-1 present."""
    line_bytes = F.octet_length(F.concat("pair_key", F.lit("\t"), F.col("mutual").cast("string"))) + 1
    per = shards.groupBy("bucket").agg(F.count(F.lit(1)).alias("pairs"), F.sum(line_bytes).alias("bytes"))
    spark = shards.sparkSession
    every = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (every.join(per, "bucket", "left")
            .select("bucket", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")))


def latest_pair_counts(parsed: DataFrame) -> DataFrame:
    """A repeated pair keeps the count of its valid line with the largest line_id."""
    return (parsed.groupBy("a", "b").agg(F.max_by("mutual", "line_id").alias("mutual"))
            .select("a", "b", "mutual"))


def counts_in_read_order(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """``a, b, mutual, position``: each pair's count on the last valid line read, and when that was.

    ``parsed`` has pair counts whose ``line_id`` is a struct of ``file`` and ``line``, and
    ``files`` the ``file, position`` of every read. Each file's last count is found first,
    so only one row per pair and file meets the read order.
    """
    last = parsed.groupBy("a", "b", F.col("line_id.file").alias("file")).agg(F.max_by("mutual", "line_id").alias("mutual"))
    read = F.max(F.struct("position", "file", "mutual")).alias("read")
    return (last.join(files.select("file", "position"), "file").groupBy("a", "b").agg(read)
            .select("a", "b", "read.mutual", "read.position"))


def scored_lists(pairs: DataFrame) -> DataFrame:
    """Every user's full candidate list, ordered by score desc then id: ``user_id, candidates``."""
    items = F.struct((-F.col("mutual")).alias("_neg"), F.col("candidate"), F.col("mutual"))
    lists = G.symmetrize(pairs).groupBy("user_id").agg(F.array_sort(F.collect_list(items)).alias("_l"))
    return lists.select("user_id", F.transform("_l", lambda s: F.struct(
        s["candidate"].alias("candidate"), s["mutual"].alias("mutual"))).alias("candidates"))


def merge_scored_lists(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Sum partial scores per (user, candidate) over all lines, then keep each user's ``k`` best.

    Users of used lines without any valid item get an empty list.
    """
    items = parsed.select("user_id", F.explode("items").alias("it")) \
        .select("user_id", F.col("it.candidate").alias("candidate"), F.col("it.mutual").alias("mutual"))
    summed = items.groupBy("user_id", "candidate").agg(F.sum("mutual").alias("mutual"))
    top = G.collect_ranked(G.rank_candidates(summed, k))
    users = parsed.select("user_id").distinct()
    return G.with_all_users(top, users)
