"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Finding all pairs within ``max_bits`` uses the generalised pigeonhole principle: the 64
bits are cut into parts, part i gets a threshold t_i, and if the sum of (t_i + 1) is
``max_bits`` + 1, any two close fingerprints are within t_i in at least one part. Bits that
tend to agree go into the same part, and the thresholds minimise the expected work; both
come from counts over all fingerprints, and any choice finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.operators.graph_analytics import connected_components
from textgraph.session import checkpoint_dir

BITS = 64

#: Fingerprints of one probed group that meet in one task; larger groups are cut into
#: blocks of about this many, and every two blocks meet.
BLOCK = 8192

_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a whole text: each bit is that of most of its shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; repeated
    shingles count each time. A text of fewer words is one shingle, one without words is 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[at:at + _HASHES_AT_ONCE].astype("<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, bits``: every row's SimHash as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle_words) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash bigint, bits bigint")


def _bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j both set, for all i, j."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            ones = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += ones.T @ ones
            rows += len(values)
        counts = np.append(both.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["cell", "n"])

    cells = distinct.select("bits").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():  # always 4,097 rows
        counts[cell] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def _parts(rows: int, both: np.ndarray, count: int) -> list[list[int]]:
    """``count`` equal parts of the bits, each grown from a free bit by its strongest correlations."""
    share = np.diag(both) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = list(range(BITS)), []
    for left in range(count, 0, -1):
        part = [free.pop(0)]
        while len(part) < (len(free) + len(part)) // left:
            best = max(free, key=lambda bit: related[bit, part].sum())
            free.remove(best)
            part.append(best)
        parts.append(sorted(part))
    return parts


def _expected_work(rows: int, share: np.ndarray, part: list[int], threshold: int) -> float:
    """Signatures to shuffle plus pairs to compare when ``part`` may differ in ``threshold`` bits."""
    if threshold < 0:
        return 0.0
    within = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits of the part
    for bit in part:
        differ = 2 * share[bit] * (1 - share[bit])
        within = np.convolve(within, [1 - differ, differ])
    signatures = len(list(combinations(part, threshold)))
    return 50.0 * rows * signatures + rows * rows / 2 * within[:threshold + 1].sum() * (threshold + 1)


def allocate(rows: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds, found by dynamic programming over the thresholds' sum."""
    share = np.diag(both) / max(rows, 1)
    plans = []
    for count in range(1, max_bits + 2):
        best: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in _parts(max(rows, 1), both, count):
            options: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for spent, (work, chosen) in best.items():
                for threshold in range(-1, min(max_bits - spent, 2) + 1):
                    total = work + _expected_work(rows, share, part, threshold)
                    now = spent + threshold + 1
                    if now <= max_bits + 1 and (now not in options or total < options[now][0]):
                        options[now] = total, [*chosen, (part, threshold)]
            best = options
        if max_bits + 1 in best:
            plans.append(best[max_bits + 1])
    return [(part, t) for part, t in min(plans, key=lambda plan: plan[0])[1] if t >= 0]


def _masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks such that fingerprints within a part's threshold agree under at least one of its masks."""
    masks = []
    for part, threshold in plan:
        for dropped in combinations(part, threshold):
            masks.append(sum(1 << bit for bit in part if bit not in dropped))
    return masks


def link_group(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect a group of fingerprints exactly as all its close pairs do.

    The group is walked from neighbour to neighbour: each value reached is compared with
    those not reached yet, so a dense group of n values gives n - 1 links, not all pairs.
    """
    links, left = [], values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            # Of signed numbers, bitwise_count counts the bits of the absolute value.
            near = np.bitwise_count((left ^ value).view(np.uint64)) <= max_bits
            if near.any():
                found = left[near]
                links += [(value, other) for other in found]
                reached += list(found)
                left = left[~near]
    return links


def close_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """``u, v``: links between distinct ``bits`` that connect the same groups as all close pairs."""
    rows, both = _bit_counts(distinct)
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in _masks(allocate(rows, both, max_bits))])
    signed = (distinct.select("bits", F.explode(masks).alias("mask"))
              .select("mask", F.col("bits").bitwiseAND(F.col("mask")).alias("key"), "bits"))
    crowded = (signed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
               .select("mask", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    dealt = (signed.join(crowded, ["mask", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .select("mask", "key", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .groupBy("mask", "key", F.least("own", "other"), F.greatest("own", "other"))
             .agg(F.collect_list("bits").alias("members"))  # two blocks at most
             .where(F.size("members") > 1).select("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values, at = column.flatten().to_numpy(), 0
            links: list[tuple[int, int]] = []
            for size in column.value_lengths().to_pylist():
                links += link_group(values[at:at + size], max_bits)
                at += size
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["u", "v"])

    return dealt.mapInArrow(run, "u bigint, v bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id, text_hash, kept``, one row for each row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, the row's own included; null
    ids are passed over, so it is null only where all are. ``fingerprint`` has 16
    hexadecimal digits. ``kept`` marks the copy that stays: the group's smallest
    (id, text hash), which repeated rows share. Null and empty texts have fingerprint 0.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = rows.groupBy("bits").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")).checkpoint()
    links = close_links(distinct, max_bits).checkpoint()
    linked = links.select(F.explode(F.array("u", "v")).alias("user_id")).distinct()
    parts = connected_components(links, linked).select(F.col("user_id").alias("bits"), "component")
    labelled = distinct.join(parts, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("kept_first"))
    # Read back from the checkpoint, so that the join below may split a fingerprint with many rows.
    groups = labelled.join(firsts, "component").select("bits", "kept_first").checkpoint()
    return rows.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("kept_first.doc_id").alias("component_id"), "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("kept_first.doc_id"))
         & (F.col("text_hash") == F.col("kept_first.text_hash"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` from each group of near-duplicates, columns unchanged.

    The texts are shuffled once, by id and text hash; rows that repeat both become one.
    """
    kept = (near_duplicates(docs, shingle_words, max_bits, id_col, text_col).where("kept")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash")).distinct())
    tagged = docs.select(F.struct(*docs.columns).alias("_row"), F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"))
    return (tagged.join(kept, tagged["_id"].eqNullSafe(kept["_kept_id"]) & (tagged["_hash"] == kept["_kept_hash"]), "left_semi")
            .dropDuplicates(["_id", "_hash"]).select("_row.*"))
