"""Cuts a corpus into shards of near equal size without parting equal texts.

The corpus is laid out as a row of atoms that no cut may split. The smallest capacity with
which all atoms fit into the shards is found by binary search, each candidate being checked
by filling shards one after the other, and the cuts are placed so that none exceeds it.
All steps are DataFrame operations; what meets in one row is a bounded array of atom sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.session import checkpoint_dir

#: Atoms for each shard, and at least so many in all: a cut lies within one atom, that is a
#: small part of a shard, of its ideal place, and the array of sizes stays small.
ATOMS_PER_SHARD = 256
LEAST_ATOMS = 1 << 16


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity with which ``sizes``, in order, fit into ``shards`` shards."""

    def fits(capacity: Column) -> Column:
        def put(state: Column, size: Column) -> Column:
            over = state["held"] + size > capacity
            return F.struct(F.when(over, size).otherwise(state["held"] + size).alias("held"),
                            (state["used"] + over.cast("int")).alias("used"))
        start = F.struct(_long(0).alias("held"), F.lit(1).alias("used"))
        return F.aggregate(sizes, start, put, lambda state: state["used"] <= shards)

    def halve(bounds: Column, _: Column) -> Column:
        middle = F.floor((bounds["low"] + bounds["high"]) / 2).cast("bigint")
        enough = fits(middle)
        return F.when(bounds["low"] >= bounds["high"], bounds).otherwise(
            F.when(enough, F.struct(bounds["low"].alias("low"), middle.alias("high")))
            .otherwise(F.struct((middle + 1).alias("low"), bounds["high"].alias("high"))))

    total = F.aggregate(sizes, _long(0), lambda a, b: a + b)
    bounds = F.struct(F.coalesce(F.array_max(sizes), _long(0)).alias("low"), total.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda b: b["high"])


def latest_fill(sizes: Column, capacity: int, shards: int) -> Column:
    """For each shard, the first atom from which the rest fits into that shard and later ones."""

    def put(state: Column, size: Column) -> Column:
        over = state["held"] + size > capacity
        return F.struct(F.when(over, size).otherwise(state["held"] + size).alias("held"),
                        (state["at"] - 1).alias("at"),
                        F.when(over, F.array_append(state["starts"], state["at"])).otherwise(state["starts"]).alias("starts"))

    start = F.struct(_long(0).alias("held"), F.size(sizes).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(F.reverse(sizes), start, put, lambda state: state["starts"])
    return F.reverse(F.slice(F.concat(starts, F.array_repeat(F.lit(0), shards)), 1, shards))


def even_cuts(sizes: Column, total: int, capacity: int, latest: list[int], shards: int) -> Column:
    """The first atom of every shard, so that none exceeds ``capacity`` and sizes are near equal.

    A shard takes atoms until it is as near as it gets to an equal part of what is left,
    unless the atoms after it would then no longer fit (``latest``, from ``latest_fill``).
    """
    need = F.array(*map(F.lit, latest), F.lit((1 << 31) - 1))

    def put(state: Column, size: Column) -> Column:
        shard = F.size(state["starts"])  # the next one
        even = (state["held"] + size / 2) * (F.lit(shards + 1) - shard) > F.lit(total) - state["before"]
        close = (state["held"] + size > capacity) | (
            (state["held"] > 0) & even & (state["at"] >= F.get(need, F.least(shard, F.lit(shards)))))
        return F.struct(F.when(close, size).otherwise(state["held"] + size).alias("held"),
                        F.when(close, state["before"] + state["held"]).otherwise(state["before"]).alias("before"),
                        (state["at"] + 1).alias("at"),
                        F.when(close, F.array_append(state["starts"], state["at"])).otherwise(state["starts"]).alias("starts"))

    start = F.struct(_long(0).alias("held"), _long(0).alias("before"), F.lit(0).alias("at"), F.array(F.lit(0)).alias("starts"))
    return F.aggregate(sizes, start, put, lambda state: state["starts"])


def shard_by_bytes(docs: DataFrame, shards: int = 40, row_bytes: int = 16,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: every row's place in one of ``shards`` shards.

    ``size`` is the text's length in UTF-8 bytes plus ``row_bytes``; a null text counts as
    empty. Rows with equal texts share a shard, whatever their number; apart from shards that
    such a group fills alone, sizes are near equal. Slots count up from 0 in each shard.
    Repeated rows each get a slot. Shards can stay empty if there are fewer texts than shards.

    Atoms are sets of whole texts by hash, so each holds all copies of its texts. Those
    larger than an equal share come first, the rest follow in hash order, which mixes texts.
    """
    checkpoint_dir(docs.sparkSession)
    atoms = max(LEAST_ATOMS, ATOMS_PER_SHARD * shards)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + row_bytes).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(atoms)).cast("int").alias("atom")).checkpoint()
    held = rows.groupBy("atom").agg(F.sum("size").alias("bytes")).checkpoint()
    total = held.agg(F.sum("bytes")).first()[0] or 0
    large = F.when(F.col("bytes") * shards > total, F.col("bytes")).otherwise(0)
    # One row with at most ``atoms`` sizes, in order.
    laid = held.agg(F.sort_array(F.collect_list(F.struct((-large).alias("first"), "atom", "bytes"))).alias("row")) \
        .select("row", F.col("row.bytes").alias("sizes")).checkpoint()
    capacity = laid.select(smallest_capacity(F.col("sizes"), shards)).first()[0]
    latest = laid.select(latest_fill(F.col("sizes"), capacity, shards)).first()[0]
    starts = laid.select(even_cuts(F.col("sizes"), total, capacity, latest, shards)).first()[0]
    shard = F.size(F.filter(F.array(*map(F.lit, starts)), lambda first: first <= F.col("at"))) - 1
    placed = laid.select(F.posexplode("row").alias("at", "one")).select(F.col("one.atom").alias("atom"), shard.alias("shard"))
    return _with_slots(rows.join(F.broadcast(placed), "atom").drop("atom"), shards)  # a row for each atom


def _with_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0, in cells small enough for one task each."""
    cells = max(1, LEAST_ATOMS // shards)
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(cells)).cast("int"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("slot", F.row_number().over(inside) - 1).join(F.broadcast(offsets), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("offset")).alias("slot")))
