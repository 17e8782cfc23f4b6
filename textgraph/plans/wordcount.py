"""Word count: the three tokenizer variants as jobs over text files, and corpus queries.

``word_count_job`` is the whole job: read lines with a declared schema, tokenize,
count with partial aggregation, and write one line per word in the chosen style,
replacing earlier output. The queries read the ``text_lines`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.text import WS, python_tuple_repr
from textgraph.operators import text as T
from textgraph.sinks.text import add_missing_folders, format_word_counts, write_lines, write_word_counts
from textgraph.sources.tables import load_table
from textgraph.sources.text import read_text

# Each tokenizer variant with its output style and layout.
VARIANTS = {
    "unicode": {"style": "tuple", "sorted": False, "single_file": False},
    "ascii": {"style": "tsv", "sorted": True, "single_file": False},
    "space": {"style": "space", "sorted": True, "single_file": True},
}


def word_count_job(spark: SparkSession, inputs, output: str, mode: str = "unicode") -> DataFrame:
    """Count words of text files and write them in the variant's style. Returns the counts.

    ``unicode``: tuple lines ('w', 3), a folder. ``ascii``: ``w<TAB>3`` sorted by word, a
    folder. ``space``: ``w 3`` sorted by word in code point order, one file; lines are
    split at LF only so a trailing CR stays in the text.
    """
    v = VARIANTS[mode]
    lines = read_text(spark, inputs, keep_cr=(mode == "space"))
    counts = T.word_count(lines, "text", mode)
    write_word_counts(counts, output, v["style"], sort=v["sorted"], single_file=v["single_file"])
    return counts


def word_count_files(spark: SparkSession, paths, out: str, mode: str = "unicode", style: str | None = None,
                     single_file: bool = False) -> DataFrame:
    """Count words of text files under ``mode`` and write them in ``style`` (default: the
    mode's own), sorted by word; ``single_file`` writes one file."""
    if style is None:
        return word_count_job(spark, paths, out, mode)
    counts = T.word_count(read_text(spark, paths, keep_cr=(mode == "space")), "text", mode)
    write_word_counts(counts, out, style, sort=True, single_file=single_file)
    return counts


def word_count_per_file_job(spark: SparkSession, inputs, output: str) -> DataFrame:
    """Count the words of many text files at once, each file's counts in a folder of its own.

    The folders are named ``file=<escaped path>`` and hold ``w<TAB>3`` lines sorted by word;
    earlier output is replaced. The folder of a file without words is empty. Returns the counts.
    """
    texts = spark.read.schema("text STRING").text(inputs)
    lines = texts.select(F.col("_metadata.file_path").alias("file"), "text")
    counts = T.word_count(lines, "text", "ascii", by=["file"])
    formatted = format_word_counts(counts, "tsv", keep=["file"])
    write_lines(formatted, output, order=["file", "word"], partition_by=["file"])
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    # Read back from its text, a path has the form that the column of file paths gives it.
    files = [hpath(hpath(jvm.java.net.URI(f)).toString()).toUri().toString() for f in texts.inputFiles()]
    add_missing_folders(spark, output, "file", files)
    return counts


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "text_lines")


def word_count_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token, splitting on runs of Unicode whitespace: ``word, count``."""
    return T.word_count(_lines(spark, folder), "text", "unicode")


def word_count_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token, splitting on runs of space, tab, LF, CR and form feed."""
    return T.word_count(_lines(spark, folder), "text", "ascii")


def word_count_space(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every field between single spaces, empty fields included."""
    return T.word_count(_lines(spark, folder), "text", "space")


def word_count_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Unicode-whitespace word counts per corpus file, all files in one job."""
    return T.word_count(_lines(spark, folder), "text", "unicode", by=["dataset"])


def top_words_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words of each corpus file, ranked, ties broken by word."""
    return T.top_words(T.word_count(_lines(spark, folder), "text", "unicode", by=["dataset"]), 20, by=["dataset"])


def distinctive_words_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty words of each corpus file that are frequent in it and rare in the others."""
    return T.distinctive_words(T.word_count(_lines(spark, folder), "text", "unicode", by=["dataset"]), 20)


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Words, tokens and bytes of the word-count output that each corpus file gets."""
    return T.output_sizes(_lines(spark, folder))


def dataset_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size profile per file: lines, blank lines, code points, longest line, tokens, vocabulary."""
    return T.text_profile(_lines(spark, folder))


def tokenizer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and tokenizer: token and distinct-token totals, to show where the variants differ."""
    return T.tokenizer_comparison(_lines(spark, folder))


def word_count_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Every word whose count differs between the three tokenizers (0 where it does not occur)."""
    return T.word_count_agreement(_lines(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every word: the sorted files that contain it, how many, and its total count."""
    return T.inverted_index(_lines(spark, folder))


def vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared vocabulary and Jaccard index of every two files that share a word."""
    return T.vocabulary_overlap(_lines(spark, folder))


def approx_distinct_words_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size per file from HyperLogLog sketches."""
    return T.approx_distinct_words(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent words with estimated counts, from a sketch of every token."""
    return T.approx_top_words(_lines(spark, folder), 100)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred two-word phrases whose words follow each other far more often than by chance."""
    return T.collocations(_lines(spark, folder))


def tuple_style_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``word, count, line``: the exact tuple-style output line of every word."""
    counts = T.word_count(_lines(spark, folder), "text", "unicode")
    return counts.select("word", "count", python_tuple_repr("word", "count").alias("line"))


# --- check SQL (DuckDB) ----------------------------------------------------------

_UNICODE_TOKENS = f"list_filter(regexp_split_to_array(text, '{WS}+'), lambda t: t <> '')"
_ASCII_TOKENS = "list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda t: t <> '')"
_SPACE_TOKENS = "string_split(text, ' ')"

WORD_COUNT_UNICODE_SQL = f"""SELECT word, count(*) AS count
FROM (SELECT unnest({_UNICODE_TOKENS}) AS word FROM text_lines) GROUP BY word"""

COLLOCATIONS_SQL = f"""WITH t AS (SELECT {_UNICODE_TOKENS} AS w FROM text_lines),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM t WHERE len(w) > 1),
c AS (SELECT p[1] AS first, p[2] AS second, count(*)::DOUBLE AS n FROM p GROUP BY 1, 2),
m AS (SELECT *, sum(n) OVER (PARTITION BY first) AS f, sum(n) OVER (PARTITION BY second) AS s, sum(n) OVER () AS total FROM c),
cells AS (SELECT first, second, n AS count, unnest([n, f - n, s - n, total - f - s + n]) AS o,
                 unnest([f * s, f * (total - s), (total - f) * s, (total - f) * (total - s)]) / total AS e
          FROM m WHERE n > 1 AND n * total > f * s),
r AS (SELECT first, second, count, round(2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END), 3) AS score FROM cells GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first, second) AS INTEGER) AS rank, first, second, CAST(count AS BIGINT) AS count, score
FROM r ORDER BY rank LIMIT 100"""

WORD_COUNT_ASCII_SQL = f"""SELECT word, count(*) AS count
FROM (SELECT unnest({_ASCII_TOKENS}) AS word FROM text_lines) GROUP BY word"""

WORD_COUNT_SPACE_SQL = f"""SELECT word, count(*) AS count
FROM (SELECT unnest({_SPACE_TOKENS}) AS word FROM text_lines) GROUP BY word"""

WORD_COUNT_BY_DATASET_SQL = f"""SELECT dataset, word, count(*) AS count
FROM (SELECT dataset, unnest({_UNICODE_TOKENS}) AS word FROM text_lines) GROUP BY dataset, word"""

TOP_WORDS_PER_DATASET_SQL = f"""WITH c AS ({WORD_COUNT_BY_DATASET_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY count DESC, word) AS rank FROM c)
SELECT dataset, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 20"""

DISTINCTIVE_WORDS_PER_DATASET_SQL = f"""WITH c AS ({WORD_COUNT_BY_DATASET_SQL}),
n AS (SELECT word, count(*) AS n_datasets FROM c GROUP BY word),
s AS (SELECT dataset, word, count, n_datasets,
             round(count * ln((SELECT count(DISTINCT dataset) FROM c) / n_datasets), 6) AS score
      FROM c JOIN n USING (word) WHERE n_datasets < (SELECT count(DISTINCT dataset) FROM c)),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY score DESC, word) AS rank FROM s)
SELECT dataset, CAST(rank AS INTEGER) AS rank, word, count, n_datasets, score FROM r WHERE rank <= 20"""

WORD_COUNT_PER_FILE_SQL = f"""WITH c AS (
  SELECT dataset, word, count(*) AS n FROM (SELECT dataset, unnest({_ASCII_TOKENS}) AS word FROM text_lines) GROUP BY ALL)
SELECT d.dataset, count(c.word) AS words, CAST(coalesce(sum(n), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(octet_length(encode(word || chr(9) || CAST(n AS VARCHAR) || chr(10)))), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT dataset FROM text_lines) d LEFT JOIN c USING (dataset) GROUP BY d.dataset"""

DATASET_TEXT_PROFILE_SQL = f"""WITH l AS (
  SELECT dataset, text, {_UNICODE_TOKENS} AS toks FROM text_lines),
v AS (SELECT dataset, count(DISTINCT w) AS distinct_words FROM (SELECT dataset, unnest(toks) AS w FROM l) GROUP BY 1)
SELECT l.dataset, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(text, '{WS}*')) AS blank_lines,
       CAST(sum(length(text)) AS BIGINT) AS chars, CAST(max(length(text)) AS BIGINT) AS max_line_chars,
       CAST(sum(len(toks)) AS BIGINT) AS tokens, coalesce(any_value(v.distinct_words), 0) AS distinct_words
FROM l LEFT JOIN v USING (dataset) GROUP BY l.dataset"""

TOKENIZER_COMPARISON_SQL = f"""WITH t AS (
  SELECT dataset, 'unicode' AS mode, unnest({_UNICODE_TOKENS}) AS w FROM text_lines
  UNION ALL SELECT dataset, 'ascii', unnest({_ASCII_TOKENS}) FROM text_lines
  UNION ALL SELECT dataset, 'space', unnest({_SPACE_TOKENS}) FROM text_lines),
g AS (SELECT DISTINCT dataset, m.mode FROM text_lines, (VALUES ('unicode'), ('ascii'), ('space')) m(mode)),
c AS (SELECT dataset, mode, count(*) AS tokens, count(DISTINCT w) AS distinct_words FROM t GROUP BY 1, 2)
SELECT g.dataset, g.mode, coalesce(c.tokens, 0) AS tokens, coalesce(c.distinct_words, 0) AS distinct_words
FROM g LEFT JOIN c USING (dataset, mode)"""

WORD_COUNT_AGREEMENT_SQL = f"""WITH t AS (
  SELECT 'unicode' AS mode, unnest({_UNICODE_TOKENS}) AS w FROM text_lines
  UNION ALL SELECT 'ascii', unnest({_ASCII_TOKENS}) FROM text_lines
  UNION ALL SELECT 'space', unnest({_SPACE_TOKENS}) FROM text_lines),
c AS (SELECT w AS word, count(*) FILTER (WHERE mode = 'unicode') AS count_unicode,
             count(*) FILTER (WHERE mode = 'ascii') AS count_ascii,
             count(*) FILTER (WHERE mode = 'space') AS count_space FROM t GROUP BY w)
SELECT * FROM c WHERE NOT (count_unicode = count_ascii AND count_ascii = count_space)"""

INVERTED_INDEX_SQL = f"""WITH t AS (SELECT dataset, unnest({_UNICODE_TOKENS}) AS word FROM text_lines)
SELECT word, list(DISTINCT dataset ORDER BY dataset) AS datasets, count(DISTINCT dataset) AS n_datasets,
       count(*) AS count FROM t GROUP BY word"""

VOCABULARY_OVERLAP_SQL = f"""WITH v AS (SELECT DISTINCT dataset, unnest({_UNICODE_TOKENS}) AS word FROM text_lines),
n AS (SELECT dataset, count(*) AS words FROM v GROUP BY dataset),
s AS (SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, count(*) AS shared
      FROM v a JOIN v b ON a.word = b.word AND a.dataset < b.dataset GROUP BY 1, 2)
SELECT s.dataset_a, s.dataset_b, s.shared, s.shared / (na.words + nb.words - s.shared) AS jaccard
FROM s JOIN n na ON na.dataset = s.dataset_a JOIN n nb ON nb.dataset = s.dataset_b"""
