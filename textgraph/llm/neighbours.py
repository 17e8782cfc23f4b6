"""Approximate nearest neighbours with a permutation index.

Some of the vectors serve as pivots, and a vector is represented by the order in which it
sees them, nearest first. Vectors that are close see the pivots in a similar order. Every
vector is posted in the inverted file of its nearest pivot; a query reads the files of the
pivots nearest to it, ranks what it finds by the footrule distance (the sum of differences
in the places of the query's nearest pivots), and compares the best by their true distance.
How many files are read and how far the comparison goes is measured on a sample first, so
vectors that form clusters cost a small part of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.session import checkpoint_dir

#: Vectors of one inverted file that meet a query's in one task; longer files are cut.
FILE_PART = 20_000

#: Queries that meet a part of a file in one task; more are cut into blocks, and every block
#: meets every part.
QUERY_BLOCK = 20_000

#: Vectors of the sample on which the settings of a search are measured, and how many of them ask.
SAMPLE = 10_000
TRIALS = 200


def orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's pivots from nearest to farthest."""
    return np.argsort((pivots ** 2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable")


def footrules(places: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """Footrule distance of many vectors from a query, over the query's ``nearest`` pivots.

    ``places`` has a row for each pivot: its place in the order of every vector.
    """
    return np.abs(places[nearest] - np.arange(len(nearest), dtype=np.int16)[:, None]).sum(0, dtype=np.int32)


def measured_settings(sample: np.ndarray, pivots: np.ndarray, depth: int, k: int, recall: float) -> tuple[int, int]:
    """The cheapest number of files to read, and largest footrule distance to compare, that
    find the share ``recall`` of the true ``k`` nearest neighbours within the sample."""
    order = orders(sample, pivots)
    places = np.argsort(order, axis=1).astype(np.int16).T.copy()
    wanted, ranks, spread = [], [], []
    for i in range(max(0, len(sample) - TRIALS), len(sample)):
        distance = ((sample - sample[i]) ** 2).sum(1)
        distance[i] = np.inf
        footrule, file_rank = footrules(places, order[i, :depth]), places[order[:, 0], i]
        near = np.argsort(distance, kind="stable")[:min(k, len(sample) - 1)]
        wanted.append(np.stack([file_rank[near], footrule[near]]))
        ranks.append(file_rank)
        spread.append(footrule)
    wanted, ranks, spread = np.concatenate(wanted, axis=1), np.concatenate(ranks), np.concatenate(spread)
    best = (np.inf, len(pivots), int(spread.max()))
    for probes in sorted({min(2 ** i, len(pivots)) for i in range(16)} | {len(pivots) * 3 // 4 or 1}):
        needed = np.sort(np.where(wanted[0] < probes, wanted[1], np.iinfo(np.int32).max))
        reach = needed[int(np.ceil(recall * len(needed))) - 1] if len(needed) else 0
        if reach < np.iinfo(np.int32).max:
            read = ranks < probes  # a place takes two bytes to read, a coordinate eight
            cost = read.mean() * depth / 4 + (read & (spread <= reach)).mean() * sample.shape[1]
            best = min(best, (cost, probes, int(reach)))
    return best[1:]


def _usable(vector: Column) -> Column:
    """Not null, not all zero, and made of finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 128, depth: int = 32,
                       recall: float = 0.96, probes: int | None = None, reach: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row, its ``k`` nearest other rows found.

    ``is_query`` is a condition on the column ``vec_id``. ``score`` is the Euclidean distance
    in double precision; ties go to the smaller id. Rows with a null id, or a vector that is
    null, all zero, not finite, or not of the most common length, take no part; rows that
    repeat both id and vector count once. Equal vectors are indexed as one entry with their
    k + 1 smallest ids, the only ones that can be among any row's nearest.

    ``pivots`` is the number of pivots and ``depth`` how many of a query's nearest ones the
    footrule distance looks at. ``probes`` is how many inverted files a query reads, and
    ``reach`` the footrule distance up to which it compares what they hold; of each file at
    least the best ``4 * (k + 1)`` are compared. Where they are not given, they are the
    cheapest that find the share ``recall`` of the neighbours within a sample of ``SAMPLE``
    vectors. In a larger table neighbours are closer, so they are found at least as often.
    Vectors without any structure have no such short cut: most files are read then.
    """
    checkpoint_dir(vectors.sparkSession)
    values = F.col(vector_col).cast("array<double>")
    rows = (vectors.select(F.col(id_col).alias("vec_id"), values.alias("vector")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
            .withColumn("key", F.concat(F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector")))))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == common.n)
    by_key = Window.partitionBy("key").orderBy("vec_id")
    entries = (rows.dropDuplicates(["vec_id", "key"]).withColumn("place", F.row_number().over(by_key)).where(F.col("place") <= k + 1)
               .groupBy("key").agg(F.collect_list("vec_id").alias("ids"), F.first("vector").alias("vector")).checkpoint())
    # Keys are hashes, so the first ones are a random sample.
    sample = np.stack(entries.orderBy("key").limit(max(SAMPLE, pivots)).select("vector").toPandas()["vector"])
    shared = vectors.sparkSession.sparkContext.broadcast(sample[:pivots])
    if probes is None or reach is None:
        measured = measured_settings(sample, sample[:pivots], depth, k, recall)
        probes, reach = probes or measured[0], measured[1] if reach is None else reach

    def posts(count: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = np.stack(batch.column("vector").to_numpy(zero_copy_only=False))
                    nearest = orders(found, shared.value)[:, :count].astype(np.int32)
                    yield batch.append_column("files", pa.array(list(nearest), pa.list_(pa.int32())))
        return run

    index = (entries.mapInArrow(posts(1), entries.select("*", F.array(F.lit(0)).alias("files")).schema)
             .select(F.col("files")[0].alias("file"), "key", "ids", "vector").checkpoint())
    parts = F.broadcast(index.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / FILE_PART).cast("int").alias("parts")))  # a row a pivot
    index = index.join(parts, "file").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    asked = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "key").distinct().checkpoint()
    blocks = F.lit(max(1, -(-asked.count() // QUERY_BLOCK)))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    queries = entries.join(asked.select("key").distinct(), "key", "left_semi").select("key", "vector")
    routed = (queries.mapInArrow(posts(probes), queries.select("*", F.array(F.lit(0)).alias("files")).schema)
              .select("key", "vector", F.explode("files").alias("file")).join(parts, "file")
              .select("key", "vector", "file", F.pmod(F.xxhash64("key"), blocks).cast("int").alias("block"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))

    def search(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(entries) and len(queries):
            points, asked, ids = np.stack(entries["vector"]), np.stack(queries["vector"]), entries["ids"].to_list()
            # The place of every pivot in a vector's order is the inverse permutation.
            places = np.argsort(orders(points, shared.value), axis=1).astype(np.int16).T.copy()
            least = min(len(points), 4 * (k + 1))
            for key, vector, mine in zip(queries["key"], asked, orders(asked, shared.value)[:, :depth]):
                footrule = footrules(places, mine)
                count = max(least, np.count_nonzero(footrule <= reach))
                best = np.argpartition(footrule, count - 1)[:count]
                distance = np.sqrt(((points[best] - vector) ** 2).sum(1))
                limit = np.partition(distance, min(k, count - 1))[min(k, count - 1)]
                found += [(key, vec_id, distance[i]) for i in np.flatnonzero(distance <= limit) for vec_id in ids[best[i]]]
        return pd.DataFrame(found, columns=["key", "vec_id", "score"])

    hits = (index.groupBy("file", "part", "block").cogroup(routed.groupBy("file", "part", "block"))
            .applyInPandas(search, "key string, vec_id bigint, score double"))
    nearest = Window.partitionBy("key").orderBy("score", "vec_id")
    best = (hits.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
            .select("key", "vec_id", "score").checkpoint())
    final = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.join(best, "key").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
