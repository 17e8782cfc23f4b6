"""Helpers that spread skewed or single-partition work over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.session import default_parallelism


#: A list is cut into at most so many blocks, and written about as many times.
MOST_BLOCKS = 64

#: Copies of each row of a per-key table in ``join_hubs``.
SALTS = 8


def join_hubs(rows: DataFrame, per_key: DataFrame, key: str, other: str) -> DataFrame:
    """Join ``rows`` with the one row that ``per_key`` has for their ``key``.

    A key's rows are dealt over ``SALTS`` tasks by their column ``other``, and its row in
    ``per_key`` is copied to each of them, so a hub is not joined in a single task. Spark
    guesses the size of the copies from that of one, so it is told not to broadcast them.
    """
    salt = F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int")
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", salt).join(copies.hint("merge"), [key, "_salt"]).drop("_salt")


def list_tiles(df: DataFrame, list_col: str, keep: list[str], key: list[str], block: int = 256) -> DataFrame:
    """Cut each row's list into blocks; one row per pair of blocks.

    Blocks have ``block`` entries, or more where the list would need over ``MOST_BLOCKS``
    of them: the task that holds a list writes it at most ``MOST_BLOCKS`` + 1 times.

    Output: ``keep`` columns, ``_b1 <= _b2`` block numbers, ``_left`` (block _b1) and
    ``_right`` (block _b2, null on the diagonal). Every row gets at least the diagonal
    tile (0, 0), so the diagonal tiles hold each list exactly once. Tiles are
    hash-partitioned by ``key`` and block numbers: the pairs of one huge list (a hub)
    are then produced by many tasks, and no task holds more than two of its blocks.
    """
    spark = df.sparkSession
    size = F.size(list_col)
    width = F.greatest(F.lit(block), F.ceil(size / MOST_BLOCKS)).cast("int")
    n_blocks = F.greatest(F.floor((size - 1) / width) + 1, F.lit(1))
    lst = F.col(list_col)
    tiles = (df.select(*keep, list_col, F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("_b1"))
             .select(*keep, list_col, "_b1", F.explode(F.sequence(F.col("_b1"), n_blocks - 1)).alias("_b2"))
             .select(*keep, "_b1", "_b2",
                     F.slice(lst, (F.col("_b1") * width + 1).cast("int"), width).alias("_left"),
                     F.when(F.col("_b1") != F.col("_b2"),
                            F.slice(lst, (F.col("_b2") * width + 1).cast("int"), width)).alias("_right")))
    return tiles.repartition(default_parallelism(spark), *[F.col(k) for k in key], "_b1", "_b2")


def _tile_columns():
    """The tile columns every consumer reads. Reading the same columns (and no filter)
    keeps the tile exchange identical across consumers, so Spark computes it once and
    reuses it instead of re-parsing and re-shuffling the lists for each consumer."""
    diagonal = F.col("_right").isNull() & (F.col("_b1") >= 0)
    return diagonal, F.col("_left"), F.col("_right")


def tile_pairs(tiles: DataFrame, keep: list[str], block: int = 256, left: str = "x", right: str = "y") -> DataFrame:
    """Every two positions i < j of the tiled lists: ``keep`` columns plus (x, y)."""
    diagonal, lft, rgt = _tile_columns()
    firsts = tiles.select(*keep, lft.alias("_l"), F.when(~diagonal, rgt).alias("_r"),
                          F.posexplode(lft).alias("_i", left))
    partners = F.coalesce(F.col("_r"), F.slice(F.col("_l"), F.col("_i") + 2, F.size("_l")))
    return firsts.select(*keep, left, F.explode(partners).alias(right))


def list_pairs(df: DataFrame, list_col: str, keep: list[str], key: list[str],
               block: int = 256, left: str = "x", right: str = "y") -> DataFrame:
    """For each row and every two positions i < j of ``list_col``, one row (x=list[i], y=list[j])."""
    return tile_pairs(list_tiles(df, list_col, keep, key, block), keep, block, left, right)


def pairs_within_groups(edges: DataFrame, group: str, member: str, block: int = 256,
                        left: str = "x", right: str = "y") -> DataFrame:
    """Every unordered pair of distinct members of each group, with the group: ``group, x, y``.

    Members of a group are hashed into chunks of about ``block`` entries (the number
    of chunks grows with the group's size), and each pair of chunks is one tile joined
    from the chunk lists. No group's members are ever collected into one row, and the
    pairs of a hot group are produced by as many tasks as it has tiles. ``edges`` must
    hold distinct (group, member) rows; x < y is not promised, only x != y.
    """
    spark = edges.sparkSession
    sizes = (edges.groupBy(group).agg(F.count(F.lit(1)).alias("_d"))
             .where(F.col("_d") >= 2)
             .select(group, (F.floor((F.col("_d") - 1) / block) + 1).alias("_nc")))
    chunks = (join_hubs(edges, sizes, group, member)
              .select(group, member, F.pmod(F.xxhash64(member), F.col("_nc")).alias("_c"))
              .groupBy(group, "_c").agg(F.collect_list(member).alias("_m")))
    tile_keys = (sizes.select(group, "_nc", F.explode(F.sequence(F.lit(0), F.col("_nc") - 1)).alias("_c1"))
                 .select(group, "_c1", F.explode(F.sequence(F.col("_c1"), F.col("_nc") - 1)).alias("_c2")))
    c1 = chunks.select(group, F.col("_c").alias("_c1"), F.col("_m").alias("_left"))
    c2 = chunks.select(group, F.col("_c").alias("_c2"), F.col("_m").alias("_right2"))
    tiles = (tile_keys.join(c1, [group, "_c1"]).join(c2, [group, "_c2"])
             .select(group, "_c1", "_c2", "_left",
                     F.when(F.col("_c1") != F.col("_c2"), F.col("_right2")).alias("_right"))
             .repartition(default_parallelism(spark), group, "_c1", "_c2"))
    firsts = tiles.select(group, "_left", "_right", F.posexplode("_left").alias("_i", left))
    partners = F.coalesce(F.col("_right"), F.slice(F.col("_left"), F.col("_i") + 2, F.size("_left")))
    return firsts.select(group, left, F.explode(partners).alias(right))


def keep_where(df: DataFrame, cond) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, written as a generator rather than a filter.

    Catalyst pushes a filter below aggregations and exchanges, which gives each
    consumer of a shared intermediate its own copy of the upstream work. A generator
    is not pushed down, so every consumer reads the one shared exchange.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return df.select(F.explode(F.when(cond, F.array(row))).alias("_k")).select(*[F.col(f"_k.{c}").alias(c) for c in cols])
