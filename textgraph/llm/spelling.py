"""Groups the spelling variants of words: words that differ by one letter, by pivotal bigrams.

Take the rarest bigrams of a word, up to the third in an order that all words share. One
edit spoils at most one of two bigrams without a common letter, so of two such pivots one
survives in every near word, and it is among that word's own rarest bigrams or the other way
round. The pivots of each word are therefore looked up among the rarest bigrams of all others.

The edit lies on one side of a surviving pivot. All letters on the other side stay, and of the
edited side either the half beside the pivot or the outer half. A pivot is looked up together
with the letters that stay, which also fixes its position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.session import checkpoint_dir

#: Letters of Latin scripts; a word is a longest run of them.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bigrams are counted in so many buckets, so the table of counts has a fixed size.
BUCKETS = 1 << 16

#: Words need so many letters to have three bigrams, two of which share no letter.
SHORTEST = 4


def count_words(docs: DataFrame, least_length: int, least_count: int, text_col: str = "text") -> DataFrame:
    """``word, n``: the distinct words of whole texts and how often they occur, A to Z in lower case.

    Only words of ``least_length`` letters that occur ``least_count`` times are kept. Null
    and empty texts have no words; repeated rows count each.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.translate(text_col, CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def bucket_of(gram: str) -> int:
    return xxhash.xxh32_intdigest(gram.encode()) % BUCKETS


def rarest_grams(word: str, counts: Sequence[int]) -> list[tuple[int, str, int]]:
    """``(count, bigram, position)`` of the word's bigrams up to the third rarest, ties with it included."""
    grams = sorted((counts[bucket_of(word[at:at + 2])], word[at:at + 2], at) for at in range(len(word) - 1))
    return [gram for gram in grams if gram[:2] <= grams[2][:2]]


def pivots(grams: list[tuple[int, str, int]]) -> tuple[int, int]:
    """Positions of the two bigrams without a common letter whose counts have the smallest sum.

    Goes through the bigrams by position and keeps the cheapest first pivot that ends before each.
    """
    by_position = sorted((at, count) for count, _, at in grams)
    best = (float("inf"), 0, 0)
    first = (float("inf"), 0)  # cheapest bigram that ends before the current one
    passed = 0
    for at, count in by_position:
        while by_position[passed][0] <= at - 2:
            first = min(first, by_position[passed][::-1])
            passed += 1
        best = min(best, (first[0] + count, first[1], at))
    return best[1], best[2]


def sides(word: str, at: int, behind: bool) -> tuple[str, str]:
    """The bigram at ``at`` with all letters that an edit on one side of it leaves, and the letters
    on the edited side, ``behind`` the bigram or before it, from the bigram outwards."""
    return ("<" + word[:at + 2], word[at + 2:]) if behind else (">" + word[at:], word[:at][::-1])


def kept_by(word: str, at: int) -> Iterator[str]:
    """Under which keys ``word`` is found by its bigram at ``at``: with the inner or outer half of either side."""
    for behind in (True, False):
        whole, side = sides(word, at, behind)
        half = len(side) // 2
        yield f"{whole}+{side[:half]}"
        yield f"{whole}-{side[half:]}"


def sought_by(word: str, at: int, behind: bool) -> Iterator[str]:
    """The keys of words that keep the bigram at ``at`` but differ by one edit on the given side of it.

    Their side may have a letter more or less, so its halves have one of two lengths.
    """
    whole, side = sides(word, at, behind)
    size = len(side)
    others = range(max(size - 1, 0), size + 2)
    for inner in {other // 2 for other in others}:
        yield f"{whole}+{side[:inner]}"
    for outer in {other - other // 2 for other in others}:
        if outer <= size:
            yield f"{whole}-{side[size - outer:]}"


def _gram_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many bigrams of the partition's words fall in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    known: dict[str, int] = {}
    for batch in batches:
        for word in batch.column(0).to_pylist():
            for at in range(len(word) - 1):
                gram = word[at:at + 2]
                if gram not in known:
                    if len(known) >= BUCKETS:
                        known.clear()
                    known[gram] = bucket_of(gram)
                counts[known[gram]] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["bucket", "n"])


def _keys(counts, seeks: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n, key``: the keys that each word seeks others by, or those that it is found by."""
    for batch in batches:
        owners: list[int] = []
        hashes: list[int] = []
        for row, word in enumerate(batch.column(0).to_pylist()):
            grams = rarest_grams(word, counts.value)
            if seeks:
                first, second = pivots(grams)
                # An edit that does not lie behind the first pivot lies before the second.
                keys = chain(sought_by(word, first, True), sought_by(word, second, False))
            else:
                keys = chain.from_iterable(kept_by(word, at) for _, _, at in grams)
            hashes += [xxhash.xxh3_64_intdigest(key) - (1 << 63) for key in keys]
            owners += [row] * (len(hashes) - len(owners))
        words = batch.take(pa.array(owners, pa.int64()))
        yield pa.RecordBatch.from_arrays([*words.columns, pa.array(hashes, pa.int64())], ["word", "n", "key"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all words at one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct ``word`` and a count ``n``. Words of under four letters and nulls have no near words.
    """
    spark = words.sparkSession
    words = words.select("word", F.col("n").cast("bigint").alias("n")).where(F.char_length("word") >= SHORTEST)
    counts = np.zeros(BUCKETS, np.int64)
    for row in words.select("word").mapInArrow(_gram_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    shared = spark.sparkContext.broadcast(counts.tolist())
    seeking, found = (words.mapInArrow(partial(_keys, shared, seeks), "word string, n bigint, key bigint") for seeks in (True, False))
    found = found.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The keys outnumber the words, which Spark would not expect when it picks a join.
    pairs = (seeking.join(found.hint("merge"), "key").where((F.abs(F.char_length("word") - F.char_length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
             .select(F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                                       F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                                                F.col("n").alias("near_n")))).alias("pair")))
    return pairs.select("pair.*").distinct()


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: every word with the more usual spelling that it is a variant of.

    ``words`` has distinct ``word`` and its count ``n``. ``form`` is the near word (one
    letter inserted, deleted or replaced) with the largest count, ties to the smaller word,
    if it is at least ``ratio`` (2 or more) times as frequent; else null. ``root`` follows forms to the last.
    Null words are left out; an empty table gives no rows.
    """
    checkpoint_dir(words.sparkSession)
    words = words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("bigint").alias("n")).checkpoint()
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    found = near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n")).checkpoint()
    forms = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Each step goes twice as far, and every form is ``ratio`` times as frequent: a few steps reach the last.
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            break
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return (words.join(found, "word", "left").join(forms, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
