"""Word counting and corpus profiling over ``(dataset, text)`` lines.

Tokenizing is a JVM regular-expression split followed by ``explode``; counting is a
``groupBy`` whose partial aggregation combines counts inside each task before the
shuffle, so frequent words and large files never concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.text import MODES, is_blank, tokens
from textgraph.operators.spread import join_hubs
from textgraph.session import stored

#: Pairs of blocks of datasets whose counts a task holds before it passes them on.
MOST_TILES = 200


def tokenize(df: DataFrame, col: str = "text", mode: str = "unicode", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``keep`` columns plus ``word``."""
    keep = keep or []
    return df.select(*keep, F.explode(tokens(col, mode)).alias("word"))


def word_count(df: DataFrame, col: str = "text", mode: str = "unicode", by: list[str] | None = None) -> DataFrame:
    """Occurrences of every token, optionally per ``by`` columns: ``*by, word, count``."""
    by = by or []
    return tokenize(df, col, mode, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 20, by: list[str] | None = None) -> DataFrame:
    """The ``k`` most frequent words per group, ranked by count desc then word; ties broken."""
    by = by or []
    w = Window.partitionBy(*by).orderBy(F.desc("count"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int").alias("rank"), "word", "count"))


def distinctive_words(counts: DataFrame, k: int = 20, by: str = "dataset") -> DataFrame:
    """The ``k`` words that best characterise each group: frequent in it, rare among the others.

    ``counts`` has ``by, word, count``. The score is count * ln(groups / groups with the word);
    words that every group uses are left out, and ties go to the smaller word.
    """
    groups = counts.agg(F.count_distinct(by)).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_datasets"))
    rare = spread.withColumn("_groups", groups).where(F.col("n_datasets") < F.col("_groups"))
    score = F.round(F.col("count") * F.log(F.col("_groups") / F.col("n_datasets")), 6)
    best = Window.partitionBy(by).orderBy(F.desc("score"), "word")
    return (counts.join(rare, "word").withColumn("score", score)
            .withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select(by, "rank", "word", "count", "n_datasets", "score"))


def output_sizes(df: DataFrame, by: str = "dataset", col: str = "text", mode: str = "ascii") -> DataFrame:
    """Per group: distinct words, tokens, and bytes of its ``word<TAB>count`` lines; 0 without tokens."""
    counts = word_count(df, col, mode, by=[by])
    line = F.octet_length("word") + F.length(F.col("count").cast("string")) + 2
    sizes = counts.groupBy(by).agg(F.count(F.lit(1)).alias("words"), F.sum("count").alias("tokens"), F.sum(line).alias("bytes"))
    return (df.select(by).distinct().join(sizes, by, "left")
            .select(by, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("words", "tokens", "bytes")]))


def text_profile(df: DataFrame, by: str = "dataset", col: str = "text") -> DataFrame:
    """Per group: lines, blank lines, code points, longest line, tokens and distinct words."""
    lines = (df.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(col)).alias("blank_lines"),
        F.sum(F.char_length(col)).cast("bigint").alias("chars"),
        F.max(F.char_length(col)).cast("bigint").alias("max_line_chars"),
        F.sum(F.size(tokens(col, "unicode"))).cast("bigint").alias("tokens")))
    vocab = (tokenize(df, col, "unicode", keep=[by]).select(by, "word").distinct()
             .groupBy(by).agg(F.count(F.lit(1)).alias("distinct_words")))
    return (lines.join(vocab, by, "left")
            .select(by, "lines", "blank_lines", "chars", "max_line_chars", "tokens",
                    F.coalesce("distinct_words", F.lit(0)).alias("distinct_words")))


def tokenizer_comparison(df: DataFrame, by: str = "dataset", col: str = "text") -> DataFrame:
    """Per group and tokenizer mode: token count and distinct token count.

    The three tokenizations share one scan; tokens are tagged with their mode and
    counted in one aggregation, then reduced to per-mode totals.
    """
    tagged = df.select(by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("mode"), tokens(col, m).alias("toks")) for m in MODES])).alias("t"))
    per_word = (tagged.select(by, F.col("t.mode").alias("mode"), F.explode("t.toks").alias("word"))
                .groupBy(by, "mode", "word").agg(F.count(F.lit(1)).alias("n")))
    totals = per_word.groupBy(by, "mode").agg(F.sum("n").alias("tokens"),
                                              F.count(F.lit(1)).alias("distinct_words"))
    grid = df.select(by).distinct().select(by, F.explode(F.array(*[F.lit(m) for m in MODES])).alias("mode"))
    return (grid.join(totals, [by, "mode"], "left")
            .select(by, "mode", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def word_count_agreement(df: DataFrame, col: str = "text") -> DataFrame:
    """Words whose counts differ between the unicode, ascii and space tokenizers."""
    tagged = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("mode"), tokens(col, m).alias("toks")) for m in MODES])).alias("t"))
    per_word = (tagged.select(F.col("t.mode").alias("mode"), F.explode("t.toks").alias("word"))
                .groupBy("word").agg(*[F.count_if(F.col("mode") == m).alias(f"count_{m}") for m in MODES]))
    return per_word.where((F.col("count_unicode") != F.col("count_ascii"))
                          | (F.col("count_ascii") != F.col("count_space")))


def inverted_index(df: DataFrame, by: str = "dataset", col: str = "text") -> DataFrame:
    """For every word: sorted distinct datasets containing it, their number and total count.

    Counts are first combined per (word, dataset), so the list built per word has one
    entry per dataset, never one per occurrence.
    """
    per = word_count(df, col, "unicode", by=[by])
    return (per.groupBy("word").agg(F.sort_array(F.collect_list(by)).alias("datasets"),
                                    F.sum("count").alias("count"))
            .select("word", "datasets", F.size("datasets").cast("bigint").alias("n_datasets"), "count"))


def vocabulary_overlap(df: DataFrame, by: str = "dataset", col: str = "text", block: int = 256) -> DataFrame:
    """Shared vocabulary and Jaccard index of every two datasets that share a word.

    Datasets are numbered and dealt into blocks of ``block``. For every two blocks, words become
    rows of 0s and 1s, a column per dataset, and a matrix product counts the shared words of all
    their pairs at once. So a word that many datasets use is not written once per pair of them.
    """
    vocab = stored(tokenize(df, col, "unicode", keep=[by]).select(by, "word").distinct(), "vocabulary")
    sizes = vocab.groupBy(by).agg(F.count(F.lit(1)).alias("n_words"))
    place = F.row_number().over(Window.orderBy(by)) - 1  # one row per dataset
    numbered = stored(sizes.select(by, "n_words", place.alias("number")), "datasets")
    words = (vocab.join(numbered, by).groupBy("word", F.expr(f"number div {block}").alias("at")).agg(F.collect_list(F.expr(f"number % {block}")).alias("members"))
             .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("at", "members"))).alias("blocks")))
    left = words.select(F.posexplode("blocks").alias("_i", "l"), "blocks")
    tiles = left.select("l", F.explode(F.slice("blocks", F.col("_i") + 1, F.size("blocks"))).alias("r")).where(
        (F.col("l.at") < F.col("r.at")) | (F.size("l.members") > 1))
    found = tiles.select("l.at", F.col("r.at").alias("to"), F.col("l.members").alias("left"), F.col("r.members").alias("right"))
    shared = found.mapInArrow(lambda batches: _count_shared(batches, block), "a INT, b INT, shared BIGINT")
    pairs = shared.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    sa = numbered.select(F.col("number").alias("a"), F.col(by).alias("dataset_a"), F.col("n_words").alias("na"))
    sb = numbered.select(F.col("number").alias("b"), F.col(by).alias("dataset_b"), F.col("n_words").alias("nb"))
    return (pairs.join(sa, "a").join(sb, "b")
            .select("dataset_a", "dataset_b", "shared",
                    (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard")))


def _count_shared(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """``a, b, shared`` for pairs a < b, from words' members ``left`` and ``right`` in blocks ``at`` and ``to``."""
    sums: dict[tuple[int, int], np.ndarray] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (at, to), counts in sums.items():
            a, b = np.nonzero(np.triu(counts, 1) if at == to else counts)
            yield pa.RecordBatch.from_arrays([pa.array((a + at * block).astype("i4")), pa.array((b + to * block).astype("i4")), pa.array(counts[a, b])], ["a", "b", "shared"])
        sums.clear()

    def marks(members: pa.ListArray) -> np.ndarray:
        held = np.zeros((len(members), block), "f4")
        held[np.repeat(np.arange(len(members)), members.value_lengths().to_numpy()), members.flatten().to_numpy()] = 1
        return held

    for batch in batches:
        at, to = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for tile in set(zip(at.tolist(), to.tolist())):
            some = pa.array((at == tile[0]) & (to == tile[1]))
            product = marks(batch.column(2).filter(some)).T @ marks(batch.column(3).filter(some))
            sums[tile] = sums.get(tile, 0) + product.astype("i8")
        if len(sums) > MOST_TILES:
            yield from rows()
    yield from rows()


def approx_distinct_words(df: DataFrame, by: str = "dataset", col: str = "text", lg_k: int = 14) -> DataFrame:
    """Estimated vocabulary size per group from mergeable HyperLogLog sketches."""
    return (tokenize(df, col, "unicode", keep=[by])
            .groupBy(by).agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double")
                             .alias("distinct_words_estimate")))


def approx_top_words(df: DataFrame, k: int = 100, col: str = "text", tracked: int = 10_000) -> DataFrame:
    """Approximate ``k`` most frequent words with their estimated counts.

    Every token of every line goes into a frequent-items sketch of ``tracked`` words, so
    tasks exchange sketches of a fixed size instead of the vocabulary.
    """
    top = tokenize(df, col, "unicode").agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("estimated_count"))


def collocations(df: DataFrame, k: int = 100, col: str = "text", mode: str = "unicode") -> DataFrame:
    """The ``k`` two-word phrases whose words follow each other far more often than by chance.

    Columns: ``rank, first, second, count, score``. Neighbouring words of one text form a pair. The score is
    the log-likelihood ratio of the pair's 2 x 2 table (first word or not, second word or not),
    rounded to 3 decimals; ties go to the smaller words. Phrases that occur once, or not more
    often than chance, are left out.
    """
    words = df.select(tokens(col, mode).alias("w")).where(F.size("w") > 1)
    pairs = words.select(F.explode(F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second"))).alias("p"))
    counted = stored(pairs.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("count")), "word-pairs")
    total = counted.agg(F.sum("count")).first()[0] or 0
    starts = counted.groupBy("first").agg(F.sum("count").alias("f"))
    ends = counted.groupBy("second").agg(F.sum("count").alias("s"))
    n, f, s = (F.col(c).cast("double") for c in ("count", "f", "s"))
    found = join_hubs(join_hubs(counted.where(F.col("count") > 1), starts, "first", "second"), ends, "second", "first").where(n * total > f * s)
    part = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)
    ratio = part(n, f, s) + part(f - n, f, total - s) + part(s - n, total - f, s) + part(total - f - s + n, total - f, total - s)
    order = [F.desc("score"), "first", "second"]
    best = found.select("first", "second", "count", F.round(2 * ratio, 3).alias("score")).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "first", "second", "count", "score")
