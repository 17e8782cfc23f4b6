"""The recommendation job's stages as separate jobs over intermediate text files,
and queries over the ``evidence_lines``, ``pair_count_lines`` and
``scored_list_lines`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.ids import hash_bucket
from textgraph.operators import shards as S
from textgraph.plans.sql_common import ADJACENCY_CTE, strip_sql
from textgraph.sinks.text import write_pair_counts, write_pair_evidence, write_recommendations, write_scored_lists
from textgraph.sources.adjacency import parse_adjacency, read_adjacency
from textgraph.sources.pairs import (parse_pair_counts, parse_pair_evidence, parse_scored_lists, read_lines,
                                     read_pair_counts, read_pair_evidence, read_scored_lists)
from textgraph.sources.tables import load_table


# --- jobs ----------------------------------------------------------------------------

def map_job(spark: SparkSession, inputs, output: str) -> None:
    """Friend-list text -> one ``pair_key<TAB>marker`` line per evidence item."""
    write_pair_evidence(S.evidence_items(read_adjacency(spark, inputs)), output)


def shard_job(spark: SparkSession, inputs, output: str, buckets: int = 6) -> DataFrame:
    """Evidence text -> pair counts, one folder per bucket (``bucket=<n>``)."""
    shards = S.pair_count_shards(S.count_pair_evidence(read_pair_evidence(spark, inputs)), buckets)
    # Spark writes no folder for a bucket without pairs; the writer adds the empty ones.
    write_pair_counts(shards, output, buckets)
    return shards


def reduce_job(spark: SparkSession, inputs, output: str) -> DataFrame:
    """Pair-count text -> ``user<TAB>c:n,...`` lines of full candidate lists, in user order."""
    lists = S.scored_lists(S.latest_pair_counts(read_pair_counts(spark, inputs)))
    write_scored_lists(lists, output)
    return lists


def merge_job(spark: SparkSession, inputs, output: str, k: int = 10) -> DataFrame:
    """Several shard folders of scored lists -> ``user<TAB>c1,c2`` top-k lines, in user order."""
    recs = S.merge_scored_lists(read_scored_lists(spark, inputs), k)
    write_recommendations(recs, output)
    return recs


# --- queries -------------------------------------------------------------------------

def friend_evidence_map(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence items of the map stage (friendship markers and mutual-friend links) by text pair key."""
    return S.evidence_map(parse_adjacency(load_table(spark, folder, "friend_lines")))


def evidence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual-friend counts of non-friend pairs from pair-evidence text."""
    return S.count_pair_evidence(parse_pair_evidence(load_table(spark, folder, "evidence_lines")))


def pair_count_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts from evidence text with the reproducible MD5 bucket of each text pair key."""
    return S.pair_count_shards(evidence_counts(spark, folder))


def bucket_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and written bytes per bucket of the shard stage, empty buckets included."""
    return S.bucket_profile(pair_count_shards(spark, folder))


def pair_key_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket of the raw key (text before the first tab) of every pair-count line."""
    lines = load_table(spark, folder, "pair_count_lines")
    key = F.substring_index(F.col("line"), "\t", 1)
    return lines.select("line_id", key.alias("key"), hash_bucket(key, 6).alias("bucket"))


def latest_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts where a repeated pair keeps the count of its last valid line."""
    return S.latest_pair_counts(parse_pair_counts(load_table(spark, folder, "pair_count_lines")))


def pair_count_read_order(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts from several files read in a stated order, where the count read last stays."""
    lines = load_table(spark, folder, "pair_count_file_lines")
    placed = lines.select(F.struct("file", F.col("line_id").alias("line")).alias("line_id"), "line")
    return S.counts_in_read_order(parse_pair_counts(placed), load_table(spark, folder, "pair_count_files"))


def scored_list_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's full scored candidate list from pair-count text."""
    return S.scored_lists(latest_pair_counts(spark, folder))


def scored_list_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Partial scored lists summed over shards, keeping each user's ten best."""
    return S.merge_scored_lists(parse_scored_lists(load_table(spark, folder, "scored_list_lines")), 10)


# --- check SQL (DuckDB) ----------------------------------------------------------

FRIEND_EVIDENCE_MAP_SQL = f"""WITH {ADJACENCY_CTE},
items AS (
  SELECT CASE WHEN CAST(user_id AS VARCHAR) < CAST(f AS VARCHAR)
              THEN CAST(user_id AS VARCHAR) || ',' || CAST(f AS VARCHAR)
              ELSE CAST(f AS VARCHAR) || ',' || CAST(user_id AS VARCHAR) END AS pair_key, '-1' AS marker
  FROM adj_e
  UNION ALL
  SELECT CASE WHEN CAST(x.f AS VARCHAR) < CAST(y.f AS VARCHAR)
              THEN CAST(x.f AS VARCHAR) || ',' || CAST(y.f AS VARCHAR)
              ELSE CAST(y.f AS VARCHAR) || ',' || CAST(x.f AS VARCHAR) END, CAST(x.user_id AS VARCHAR)
  FROM adj_e x JOIN adj_e y ON x.line_id = y.line_id AND x.pos < y.pos)
SELECT pair_key, marker, count(*) AS n FROM items GROUP BY 1, 2"""

_EVIDENCE = f"""ev AS (
  SELECT string_split(line, chr(9)) AS fields FROM evidence_lines),
ev2 AS (SELECT fields, string_split(fields[1], ',') AS ids FROM ev WHERE len(fields) = 2),
ev3 AS (SELECT {strip_sql('ids[1]')} AS x, {strip_sql('ids[2]')} AS y, {strip_sql('fields[2]')} AS marker
        FROM ev2 WHERE len(ids) = 2),
ev4 AS (SELECT least(TRY_CAST(x AS BIGINT), TRY_CAST(y AS BIGINT)) AS a,
               greatest(TRY_CAST(x AS BIGINT), TRY_CAST(y AS BIGINT)) AS b, marker
        FROM ev3 WHERE regexp_full_match(x, '[0-9]+') AND regexp_full_match(y, '[0-9]+')
          AND TRY_CAST(x AS BIGINT) IS NOT NULL AND TRY_CAST(y AS BIGINT) IS NOT NULL),
counts AS (SELECT a, b, count(*) FILTER (WHERE marker <> '-1') AS mutual FROM ev4 GROUP BY a, b
           HAVING count(*) FILTER (WHERE marker = '-1') = 0 AND count(*) FILTER (WHERE marker <> '-1') > 0)"""

EVIDENCE_COUNTS_SQL = f"""WITH {_EVIDENCE}
SELECT a, b, mutual FROM counts"""

_KEY = ("CASE WHEN CAST(a AS VARCHAR) < CAST(b AS VARCHAR) THEN CAST(a AS VARCHAR) || ',' || CAST(b AS VARCHAR) "
        "ELSE CAST(b AS VARCHAR) || ',' || CAST(a AS VARCHAR) END")


def _bucket_sql(key: str) -> str:
    return f"CAST(CAST(('0x' || substr(md5({key}), 1, 8)) AS BIGINT) % 6 AS INTEGER)"


PAIR_COUNT_SHARDS_SQL = f"""WITH {_EVIDENCE}
SELECT {_KEY} AS pair_key, mutual, {_bucket_sql(_KEY)} AS bucket FROM counts"""

BUCKET_PROFILE_SQL = f"""WITH s AS ({PAIR_COUNT_SHARDS_SQL}),
b AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(6))
SELECT b.bucket, count(s.pair_key) AS pairs,
       CAST(coalesce(sum(octet_length(encode(s.pair_key || chr(9) || CAST(s.mutual AS VARCHAR))) + 1), 0) AS BIGINT)
         AS bytes
FROM b LEFT JOIN s USING (bucket) GROUP BY b.bucket"""

PAIR_KEY_BUCKETS_SQL = f"""WITH k AS (SELECT line_id, split_part(line, chr(9), 1) AS key FROM pair_count_lines)
SELECT line_id, key, {_bucket_sql('key')} AS bucket FROM k"""

PAIR_COUNT_READ_ORDER_SQL = f"""WITH f AS (
  SELECT position, file, line_id, string_split(line, chr(9)) AS fields
  FROM pair_count_files JOIN pair_count_file_lines USING (file)),
i AS (SELECT position, file, line_id, string_split(fields[1], ',') AS ids, {strip_sql('fields[2]')} AS n FROM f WHERE len(fields) = 2),
v AS (SELECT position, file, line_id, TRY_CAST(ids[1] AS BIGINT) AS x, TRY_CAST(ids[2] AS BIGINT) AS y, TRY_CAST(n AS BIGINT) AS mutual
      FROM i WHERE len(ids) = 2 AND regexp_full_match(ids[1], '[0-9]+') AND regexp_full_match(ids[2], '[0-9]+')
        AND regexp_full_match(n, '[+-]?[0-9]+'))
SELECT DISTINCT ON (a, b) least(x, y) AS a, greatest(x, y) AS b, mutual, position FROM v
WHERE mutual > 0 AND x IS NOT NULL AND y IS NOT NULL ORDER BY a, b, position DESC, file DESC, line_id DESC"""

_PAIR_COUNTS = f"""pc AS (SELECT line_id, string_split(line, chr(9)) AS fields FROM pair_count_lines),
pc2 AS (SELECT line_id, string_split(fields[1], ',') AS ids, {strip_sql('fields[2]')} AS n
        FROM pc WHERE len(fields) = 2),
pc3 AS (SELECT line_id, least(TRY_CAST(ids[1] AS BIGINT), TRY_CAST(ids[2] AS BIGINT)) AS a,
               greatest(TRY_CAST(ids[1] AS BIGINT), TRY_CAST(ids[2] AS BIGINT)) AS b, TRY_CAST(n AS BIGINT) AS mutual
        FROM pc2 WHERE len(ids) = 2 AND regexp_full_match(ids[1], '[0-9]+') AND regexp_full_match(ids[2], '[0-9]+')
          AND regexp_full_match(n, '[+-]?[0-9]+')),
latest AS (SELECT a, b, arg_max(mutual, line_id) AS mutual FROM pc3
           WHERE mutual > 0 AND a IS NOT NULL AND b IS NOT NULL GROUP BY a, b)"""

LATEST_PAIR_COUNTS_SQL = f"""WITH {_PAIR_COUNTS}
SELECT a, b, mutual FROM latest"""

SCORED_LIST_REDUCE_SQL = f"""WITH {_PAIR_COUNTS},
s AS (SELECT a AS user_id, b AS candidate, mutual FROM latest UNION ALL
      SELECT b, a, mutual FROM latest WHERE a <> b)
SELECT user_id, list({{'candidate': candidate, 'mutual': mutual}} ORDER BY mutual DESC, candidate) AS candidates
FROM s GROUP BY user_id"""

SCORED_LIST_MERGE_SQL = f"""WITH sl AS (SELECT line_id, string_split(line, chr(9)) AS fields FROM scored_list_lines),
used AS (SELECT line_id, TRY_CAST({strip_sql('fields[1]')} AS BIGINT) AS user_id, fields[2] AS body
         FROM sl WHERE len(fields) = 2 AND regexp_full_match({strip_sql('fields[1]')}, '[0-9]+')),
it AS (SELECT user_id, unnest(string_split(body, ',')) AS item FROM used),
parts AS (SELECT user_id, {strip_sql("split_part(item, ':', 1)")} AS c,
                 {strip_sql("substr(item, strpos(item, ':') + 1)")} AS n
          FROM it WHERE item <> '' AND strpos(item, ':') > 0),
ok AS (SELECT user_id, TRY_CAST(c AS BIGINT) AS candidate, TRY_CAST(n AS BIGINT) AS mutual FROM parts
       WHERE regexp_full_match(c, '[0-9]+') AND regexp_full_match(n, '[+-]?[0-9]+')),
summed AS (SELECT user_id, candidate, sum(mutual) AS mutual FROM ok GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate) AS rank FROM summed),
users AS (SELECT DISTINCT user_id FROM used WHERE user_id IS NOT NULL)
SELECT u.user_id, coalesce(list(r.candidate ORDER BY r.rank) FILTER (WHERE r.candidate IS NOT NULL),
                           CAST([] AS BIGINT[])) AS recommendations
FROM users u LEFT JOIN ranked r ON r.user_id = u.user_id AND r.rank <= 10 GROUP BY u.user_id"""
