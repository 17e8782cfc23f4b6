"""Friend recommendation: the whole job, its stages and its named queries.

Each query takes ``(spark, folder)`` and reads the Parquet tables ``friend_lines`` and
``report_cohort`` in that folder. ``recommend_job`` is the end-to-end job over text
files: parse adjacency lines, compute recommendations, write them as sorted
``user<TAB>c1,c2`` lines and write the cohort report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.ids import id_sort_key
from textgraph.operators import cohort as C
from textgraph.operators import graph as G
from textgraph.operators import graph_analytics as GA
from textgraph.operators import quality as Q
from textgraph.operators.communities import find_communities, modularity
from textgraph.operators.cores import core_numbers
from textgraph.operators.link_model import count_hits, near_and_far_pairs, rank_open_pairs, recommend_likely_friends
from textgraph.plans.sql_common import ADJACENCY_CTE, strip_sql
from textgraph.session import checkpoint_dir, stored, work_dir
from textgraph.sinks.text import write_cohort_report, write_recommendations
from textgraph.sources.adjacency import parse_adjacency, parse_adjacency_text_ids, read_adjacency
from textgraph.sources.tables import load_table
from textgraph.sources.text import written_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "friend_lines")


def _adj(spark: SparkSession, folder: str) -> DataFrame:
    return parse_adjacency(_lines(spark, folder))


def _cohort(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "report_cohort")


def _edges_users(spark: SparkSession, folder: str):
    """Adjacency rows, the clean undirected edge table and all users.

    The edge table feeds several joins and aggregations of one query, so it is written
    once to the shared checkpoint folder instead of being rebuilt by each consumer.
    """
    adj = _adj(spark, folder)
    checkpoint_dir(spark)
    return adj, GA.undirected_edges(adj).checkpoint(), G.all_users(adj)


# --- the job -------------------------------------------------------------------------

def recommend_job(spark: SparkSession, inputs, out_dir: str, cohort_ids: list[int] | list[str] | None = None,
                  k: int = 10, id_type: str = "bigint") -> DataFrame:
    """Read adjacency text files, write recommendations and an optional cohort report.

    Writes ``<out_dir>/recommendations`` (part files in user order, replacing earlier
    output) and, with ``cohort_ids``, ``<out_dir>/cohort_report.txt`` (one file in
    cohort order). ``id_type='string'`` keeps ids verbatim as text and orders them
    digits-first by value. Returns the recommendations DataFrame.
    """
    adj = read_adjacency(spark, inputs, id_type=id_type)
    order = id_sort_key if id_type == "string" else (lambda c: c)
    checkpoint_dir(spark)
    recs = G.recommend_friends(adj, k, order=order).checkpoint()  # read for both outputs
    write_recommendations(recs, f"{out_dir}/recommendations", order(F.col("user_id")))
    if cohort_ids:
        cohort = spark.createDataFrame(list(enumerate(cohort_ids, start=1)), f"position INT, user_id {id_type}")
        write_cohort_report(C.cohort_report(recs, cohort), f"{out_dir}/cohort_report.txt")
    return recs


def write_recommendation_files(recs: DataFrame, cohort: DataFrame, out_dir: str, single_file: bool = True) -> list[str]:
    """Everyone's recommendations and the cohort's report as one text file each, replacing earlier ones.

    Without ``single_file`` each is a folder of ordered part files, written in parallel.
    """
    paths = [f"{out_dir}/friend_recommendations.txt", f"{out_dir}/report_recommendations.txt"]
    write_recommendations(recs, paths[0], single_file=single_file)
    write_cohort_report(C.cohort_report(recs, cohort), paths[1], single_file=single_file)
    return paths


def clean_adjacency_job(spark: SparkSession, inputs, output: str) -> DataFrame:
    """Write repaired adjacency text: one mutual, sorted ``user<TAB>f1,f2`` line per user."""
    adj = read_adjacency(spark, inputs)
    clean = GA.clean_adjacency(GA.undirected_edges(adj), G.all_users(adj))
    write_recommendations(clean, output, col="friends")
    return clean


def adjacency_quality_job(spark: SparkSession, inputs, out_dir: str) -> DataFrame:
    """Write the defect counts (``report``, JSON Lines) and the rejected lines (``quarantine``)."""
    from textgraph.sources.pairs import read_lines
    lines = read_lines(spark, inputs)
    adj = parse_adjacency(lines)
    report = Q.adjacency_quality(lines, adj, GA.one_sided_edges(adj))
    report.write.mode("overwrite").json(f"{out_dir}/report")
    Q.adjacency_quarantine(lines).write.mode("overwrite").json(f"{out_dir}/quarantine")
    return report


# --- queries -------------------------------------------------------------------------

def adjacency_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed adjacency rows: ``line_id, user_id, friends``."""
    return _adj(spark, folder)


def friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical unordered friend pairs with the number of list entries asserting each."""
    return G.friendships(_adj(spark, folder))


def wedges(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of friends of a user, with that user as the link, and how often it occurs."""
    return G.wedges(_adj(spark, folder))


def all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every id that owns a friend list or appears in one."""
    return G.all_users(_adj(spark, folder))


def mutual_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual-friend count of every pair of non-friends that share a friend."""
    return G.mutual_counts(_adj(spark, folder))


def candidate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's full candidate list with scores, both directions of each pair."""
    return G.candidate_scores(_adj(spark, folder))


def top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ten best candidates with rank and score, in long form."""
    return G.top_candidates(_adj(spark, folder), 10)


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Every user with up to ten recommended non-friends, ranked by mutual friends."""
    return G.recommend_friends(_adj(spark, folder), 10)


def friend_recommendations_text_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations with ids kept verbatim as text, ordered digits-first by value."""
    adj = parse_adjacency_text_ids(_lines(spark, folder))
    return G.recommend_friends(adj, 10, order=id_sort_key)


def cohort_report(spark: SparkSession, folder: str) -> DataFrame:
    """One report line per chosen user: their recommendations, or that none were found."""
    cohort = _cohort(spark, folder)
    return C.cohort_report(G.recommend_friends(C.lists_about(_adj(spark, folder), cohort), 10, only=cohort), cohort)


def cohort_report_text_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The report on chosen users with ids kept verbatim as text, so that '7' is not '007'."""
    cohort = _cohort(spark, folder).withColumn("user_id", F.col("user_id").cast("string"))
    adj = C.lists_about(parse_adjacency_text_ids(_lines(spark, folder)), cohort)
    return C.cohort_report(G.recommend_friends(adj, 10, order=id_sort_key, only=cohort), cohort)


def recommendation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the two texts that the recommendation job writes, with its place in bytes.

    The texts are left in their part files, so no process has to copy all lines.
    """
    checkpoint_dir(spark)
    recs = G.recommend_friends(_adj(spark, folder), 10).checkpoint()  # read for both texts
    out_dir = work_dir(spark, "recommendation-files")
    return written_lines(spark, write_recommendation_files(recs, _cohort(spark, folder), out_dir, single_file=False))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hide a tenth of the friendships, recommend from the rest, and count how many come back."""
    _, edges, _ = _edges_users(spark, folder)
    return GA.backtest_recommendations(edges)


def recommendation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend by a model of who becomes friends, learned while a tenth of the friendships is hidden.

    The hidden friendships it finds, and those that the ranking by mutual friends finds, are logged.
    """
    _, edges, _ = _edges_users(spark, folder)
    hidden = GA.hidden_friendship(parts=10)
    pairs, far = near_and_far_pairs(edges.where(~hidden))
    ranked = stored(recommend_likely_friends(pairs, to_come=1 / 9, far=far), "likely-friends")
    by_mutual = rank_open_pairs(pairs, F.col("mutual"), far=far)
    logging.getLogger(__name__).info("hidden friendships found: %d by the model, %d by mutual friends",
                                     count_hits(ranked, edges.where(hidden)), count_hits(by_mutual, edges.where(hidden)))
    return ranked


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities whose members are friends mostly among themselves; their modularity is logged."""
    _, edges, users = _edges_users(spark, folder)
    communities = find_communities(edges, users).checkpoint()
    logging.getLogger(__name__).info("modularity of the communities: %s", modularity(edges, communities))
    return communities


def friend_cores(spark: SparkSession, folder: str) -> DataFrame:
    """How deep inside the friendship graph each user is: the largest k whose k-core holds them."""
    _, edges, users = _edges_users(spark, folder)
    return core_numbers(edges, users)


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all pairs of users within one to six steps of friendship, from sketches."""
    _, edges, users = _edges_users(spark, folder)
    return GA.degrees_of_separation(edges, users)


def recommendation_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many recommended ids every two chosen users share."""
    cohort = _cohort(spark, folder)
    return C.recommendation_overlap(G.recommend_friends(C.lists_about(_adj(spark, folder), cohort), 10, only=cohort), cohort)


def recommendation_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """For chosen users' ranked candidates, the ids whose lists hold both (the mutual friends)."""
    cohort = _cohort(spark, folder)
    adj = C.lists_about(_adj(spark, folder), cohort)
    return C.recommendation_explanations(adj, G.top_candidates(adj, 10, only=cohort), cohort)


def reciprocal_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs a < b where each is in the other's top ten."""
    top = G.top_candidates(_adj(spark, folder), 10).where(F.col("user_id") != F.col("candidate"))
    forward = top.select(F.col("user_id").alias("a"), F.col("candidate").alias("b")).where(F.col("a") < F.col("b"))
    backward = top.select(F.col("candidate").alias("a"), F.col("user_id").alias("b")).where(F.col("a") < F.col("b"))
    return forward.join(backward, ["a", "b"], "left_semi")


def recommendation_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many users receive zero, one, ... ten recommendations."""
    recs = G.recommend_friends(_adj(spark, folder), 10)
    return recs.groupBy(F.size("recommendations").cast("int").alias("k")).agg(F.count(F.lit(1)).alias("users"))


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row size profile: input lines, parsed rows, evidence rows, users with candidates, users."""
    lines = _lines(spark, folder)
    return G.graph_profile(lines, parse_adjacency(lines))


def one_sided_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Listed friendships that the friend does not list back."""
    return GA.one_sided_edges(_adj(spark, folder))


def clean_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual, deduplicated, sorted friend list of every user, without self-friendship."""
    adj, edges, users = _edges_users(spark, folder)
    return GA.clean_adjacency(edges, users)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have each number of distinct listed friends."""
    adj = _adj(spark, folder)
    return GA.degree_distribution(GA.listed_degree(adj, G.all_users(adj)))


def top_connected_users(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred users with the most distinct listed friends, with their number of lines."""
    adj = _adj(spark, folder)
    return GA.top_connected(GA.listed_degree(adj, G.all_users(adj)), 100)


def cohort_mutual_friends(spark: SparkSession, folder: str) -> DataFrame:
    """For every two chosen users: are they friends, and how many friends they share."""
    _, edges, _ = _edges_users(spark, folder)
    return C.cohort_mutual_friends(edges, _cohort(spark, folder))


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: friends, and pairs of friends who are friends with each other."""
    _, edges, users = _edges_users(spark, folder)
    return GA.triangle_counts(edges, users)


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the exact number of people exactly two steps away."""
    _, edges, users = _edges_users(spark, folder)
    return GA.two_hop_reach(edges, users)


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of the friendship graph, labelled by their smallest id, with sizes."""
    _, edges, users = _edges_users(spark, folder)
    return GA.connected_components(edges, users)


def adjacency_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the nine kinds of friend-list defects, every kind present."""
    lines = _lines(spark, folder)
    adj = parse_adjacency(lines)
    return Q.adjacency_quality(lines, adj, GA.one_sided_edges(adj))


# --- check SQL (DuckDB, views named after the tables) ------------------------------

FRIEND_RECOMMENDATIONS_SQL = f"""WITH {ADJACENCY_CTE}
SELECT user_id, recommendations FROM adj_recs"""

FRIENDSHIPS_SQL = f"""WITH {ADJACENCY_CTE}
SELECT least(user_id, f) AS a, greatest(user_id, f) AS b, count(*) AS entries FROM adj_e GROUP BY 1, 2"""

WEDGES_SQL = f"""WITH {ADJACENCY_CTE}
SELECT a, b, via, count(*) AS n FROM adj_wedges GROUP BY 1, 2, 3"""

ALL_USERS_SQL = f"""WITH {ADJACENCY_CTE}
SELECT user_id FROM adj_users"""

ADJACENCY_PARSE_SQL = f"""WITH {ADJACENCY_CTE}
SELECT line_id, user_id, friends FROM adj"""

MUTUAL_COUNTS_SQL = f"""WITH {ADJACENCY_CTE}
SELECT a, b, mutual FROM adj_mutual"""

CANDIDATE_SCORES_SQL = f"""WITH {ADJACENCY_CTE}
SELECT user_id, candidate, mutual FROM adj_scores"""

TOP_CANDIDATES_SQL = f"""WITH {ADJACENCY_CTE}
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate, mutual FROM adj_ranked WHERE rank <= 10"""

COHORT_REPORT_SQL = f"""WITH {ADJACENCY_CTE}
SELECT c.position, c.user_id,
       'User ' || CAST(c.user_id AS VARCHAR) || ': ' ||
       CASE WHEN coalesce(len(r.recommendations), 0) > 0
            THEN array_to_string(r.recommendations, ',') ELSE 'No recommendations found' END AS line
FROM report_cohort c LEFT JOIN adj_recs r ON r.user_id = c.user_id"""

_FILE_LINES = """
SELECT file, line_no, CAST(coalesce(sum(octet_length(encode(line)) + 1) OVER (
         PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_start, line
FROM l"""

RECOMMENDATION_FILES_SQL = f"""WITH {ADJACENCY_CTE},
l AS (SELECT 'friend_recommendations.txt' AS file, row_number() OVER (ORDER BY user_id) AS line_no,
             user_id || chr(9) || array_to_string(recommendations, ',') AS line FROM adj_recs
      UNION ALL
      SELECT 'report_recommendations.txt', row_number() OVER (ORDER BY c.position),
             'User ' || c.user_id || ': ' || CASE WHEN coalesce(len(r.recommendations), 0) > 0
               THEN array_to_string(r.recommendations, ',') ELSE 'No recommendations found' END
      FROM report_cohort c LEFT JOIN adj_recs r ON r.user_id = c.user_id){_FILE_LINES}"""

RECOMMENDATION_BACKTEST_SQL = f"""WITH {ADJACENCY_CTE},
e AS (SELECT u, v, CAST('0x' || substr(md5(least(CAST(u AS VARCHAR), CAST(v AS VARCHAR)) || ',' ||
                                           greatest(CAST(u AS VARCHAR), CAST(v AS VARCHAR))), 1, 8) AS BIGINT) % 10 = 0 AS hidden
      FROM adj_clean),
t AS (SELECT u, v FROM e WHERE NOT hidden),
s AS (SELECT p.u, q.v, count(*) AS shared FROM t p JOIN t q ON p.v = q.u AND p.u <> q.v GROUP BY ALL),
r AS (SELECT s.u, s.v, row_number() OVER (PARTITION BY s.u ORDER BY shared DESC, s.v) AS rank
      FROM s ANTI JOIN t ON t.u = s.u AND t.v = s.v),
m AS (SELECT rank, h.u IS NOT NULL AS hit FROM r LEFT JOIN (SELECT * FROM e WHERE hidden) h ON h.u = r.u AND h.v = r.v WHERE rank <= 10),
c AS (SELECT CAST(range AS INTEGER) AS k, count(rank) AS recommended, count(*) FILTER (WHERE hit) AS hits
      FROM range(1, 11) LEFT JOIN m ON rank <= range GROUP BY range)
SELECT k, recommended, hits, hits / nullif(recommended, 0) AS precision,
       hits / nullif((SELECT count(*) FROM e WHERE hidden), 0) AS recall FROM c"""

RECOMMENDATION_OVERLAP_SQL = f"""WITH {ADJACENCY_CTE},
ids AS (SELECT DISTINCT user_id FROM report_cohort),
lists AS (SELECT i.user_id, coalesce(r.recommendations, CAST([] AS BIGINT[])) AS recs
          FROM ids i LEFT JOIN adj_recs r USING (user_id))
SELECT x.user_id AS user_a, y.user_id AS user_b,
       CAST(len(list_intersect(list_distinct(x.recs), list_distinct(y.recs))) AS BIGINT) AS shared
FROM lists x JOIN lists y ON x.user_id < y.user_id"""

RECIPROCAL_RECOMMENDATIONS_SQL = f"""WITH {ADJACENCY_CTE},
t AS (SELECT user_id, candidate FROM adj_ranked WHERE rank <= 10 AND user_id <> candidate)
SELECT x.user_id AS a, x.candidate AS b FROM t x JOIN t y ON x.user_id = y.candidate AND x.candidate = y.user_id
WHERE x.user_id < x.candidate"""

RECOMMENDATION_SIZE_DISTRIBUTION_SQL = f"""WITH {ADJACENCY_CTE}
SELECT CAST(len(recommendations) AS INTEGER) AS k, count(*) AS users FROM adj_recs GROUP BY 1"""

GRAPH_PROFILE_SQL = f"""WITH {ADJACENCY_CTE}
SELECT (SELECT count(*) FROM friend_lines) AS input_lines,
       (SELECT count(*) FROM adj) AS parsed_rows,
       (SELECT CAST(coalesce(sum(len(friends) * (len(friends) + 1) // 2), 0) AS BIGINT) FROM adj) AS evidence_rows,
       (SELECT count(DISTINCT user_id) FROM adj_scores) AS users_with_candidates,
       (SELECT count(*) FROM adj_users) AS total_users"""

ONE_SIDED_EDGES_SQL = f"""WITH {ADJACENCY_CTE},
l AS (SELECT DISTINCT user_id, f AS friend_id FROM adj_e WHERE user_id <> f)
SELECT user_id, friend_id FROM l
WHERE NOT EXISTS (SELECT 1 FROM l r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)"""

CLEAN_ADJACENCY_SQL = f"""WITH {ADJACENCY_CTE}
SELECT u.user_id, coalesce(list(c.v ORDER BY c.v) FILTER (WHERE c.v IS NOT NULL), CAST([] AS BIGINT[])) AS friends
FROM adj_users u LEFT JOIN adj_clean c ON c.u = u.user_id GROUP BY u.user_id"""

DEGREE_DISTRIBUTION_SQL = f"""WITH {ADJACENCY_CTE},
d AS (SELECT u.user_id, count(DISTINCT e.f) FILTER (WHERE e.f <> e.user_id) AS degree
      FROM adj_users u LEFT JOIN adj_e e ON e.user_id = u.user_id GROUP BY u.user_id)
SELECT degree, count(*) AS users FROM d GROUP BY degree"""

TOP_CONNECTED_USERS_SQL = f"""WITH {ADJACENCY_CTE},
d AS (SELECT u.user_id, count(DISTINCT e.f) FILTER (WHERE e.f <> e.user_id) AS degree
      FROM adj_users u LEFT JOIN adj_e e ON e.user_id = u.user_id GROUP BY u.user_id),
l AS (SELECT user_id, count(*) AS lines FROM adj GROUP BY user_id),
r AS (SELECT d.user_id, d.degree, coalesce(l.lines, 0) AS lines,
             row_number() OVER (ORDER BY d.degree DESC, d.user_id) AS rank
      FROM d LEFT JOIN l USING (user_id))
SELECT CAST(rank AS INTEGER) AS rank, user_id, degree, lines FROM r WHERE rank <= 100"""

COHORT_MUTUAL_FRIENDS_SQL = f"""WITH {ADJACENCY_CTE},
ids AS (SELECT DISTINCT user_id FROM report_cohort)
SELECT x.user_id AS user_a, y.user_id AS user_b,
       EXISTS (SELECT 1 FROM adj_clean c WHERE c.u = x.user_id AND c.v = y.user_id) AS friends,
       (SELECT count(*) FROM adj_clean p JOIN adj_clean q ON p.v = q.v
        WHERE p.u = x.user_id AND q.u = y.user_id) AS mutual
FROM ids x JOIN ids y ON x.user_id < y.user_id"""

TRIANGLE_COUNTS_SQL = f"""WITH {ADJACENCY_CTE},
t AS (SELECT p.u AS user_id, count(*) AS n FROM adj_clean p JOIN adj_clean q ON p.u = q.u AND p.v < q.v
      JOIN adj_clean r ON r.u = p.v AND r.v = q.v GROUP BY p.u),
d AS (SELECT u AS user_id, count(*) AS degree FROM adj_clean GROUP BY u)
SELECT u.user_id, coalesce(d.degree, 0) AS degree, coalesce(t.n, 0) AS triangles
FROM adj_users u LEFT JOIN d USING (user_id) LEFT JOIN t USING (user_id)"""

TWO_HOP_REACH_SQL = f"""WITH {ADJACENCY_CTE},
two AS (SELECT DISTINCT p.u AS user_id, q.v AS z FROM adj_clean p JOIN adj_clean q ON q.u = p.v
        WHERE q.v <> p.u
          AND NOT EXISTS (SELECT 1 FROM adj_clean c WHERE c.u = p.u AND c.v = q.v)),
r AS (SELECT user_id, count(*) AS reach FROM two GROUP BY user_id)
SELECT u.user_id, coalesce(r.reach, 0) AS reach FROM adj_users u LEFT JOIN r USING (user_id)"""


def adjacency_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Friend-list lines rejected or truncated by parsing: ``line_id, issue, line``."""
    return Q.adjacency_quarantine(_lines(spark, folder))

RECOMMENDATION_EXPLANATIONS_SQL = f"""WITH {ADJACENCY_CTE},
ids AS (SELECT DISTINCT user_id FROM report_cohort),
t AS (SELECT * FROM adj_ranked WHERE rank <= 10 AND user_id IN (SELECT user_id FROM ids)),
v AS (SELECT t.user_id, t.rank, x.user_id AS via
      FROM t JOIN adj_e x ON x.f = t.user_id
             JOIN adj_e y ON y.line_id = x.line_id AND y.f = t.candidate AND y.pos <> x.pos)
SELECT t.user_id, CAST(t.rank AS INTEGER) AS rank, t.candidate, t.mutual,
       coalesce(list(DISTINCT v.via ORDER BY v.via) FILTER (WHERE v.via IS NOT NULL), CAST([] AS BIGINT[])) AS via
FROM t LEFT JOIN v ON v.user_id = t.user_id AND v.rank = t.rank
GROUP BY t.user_id, t.rank, t.candidate, t.mutual"""

_NUMERIC = "regexp_full_match({x}, '[0-9]+')"

FRIEND_RECOMMENDATIONS_TEXT_IDS_SQL = f"""WITH
ts AS (SELECT line_id, {strip_sql('line')} AS s FROM friend_lines),
tf AS (SELECT line_id, string_split(s, chr(9)) AS fields FROM ts WHERE s <> ''),
tadj AS (
  SELECT line_id, {strip_sql('fields[1]')} AS user_id,
         CASE WHEN len(fields) = 2 THEN
           list_filter(list_transform(string_split(fields[2], ','), lambda x: {strip_sql('x')}), lambda x: x <> '')
         ELSE CAST([] AS VARCHAR[]) END AS friends
  FROM tf WHERE {strip_sql('fields[1]')} <> ''),
te AS (SELECT line_id, user_id, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM tadj),
tusers AS (SELECT user_id FROM tadj UNION SELECT f FROM te),
tblocked AS (SELECT DISTINCT least(user_id, f) AS a, greatest(user_id, f) AS b FROM te),
tw AS (SELECT least(x.f, y.f) AS a, greatest(x.f, y.f) AS b, count(*) AS n
       FROM te x JOIN te y ON x.line_id = y.line_id AND x.pos < y.pos GROUP BY 1, 2),
tm AS (SELECT * FROM tw WHERE NOT EXISTS (SELECT 1 FROM tblocked k WHERE k.a = tw.a AND k.b = tw.b)),
tc AS (SELECT a AS u, b AS v, n FROM tm UNION ALL SELECT b, a, n FROM tm WHERE a <> b),
tk AS (SELECT u, v, row_number() OVER (PARTITION BY u ORDER BY n DESC,
         CASE WHEN {_NUMERIC.format(x='v')} THEN 0 ELSE 1 END,
         CASE WHEN {_NUMERIC.format(x='v')} THEN length(ltrim(v, '0')) END,
         CASE WHEN {_NUMERIC.format(x='v')} THEN ltrim(v, '0') END, v) AS rk FROM tc)
SELECT u.user_id,
       coalesce(list(k.v ORDER BY k.rk) FILTER (WHERE k.v IS NOT NULL), CAST([] AS VARCHAR[])) AS recommendations
FROM tusers u LEFT JOIN tk k ON k.u = u.user_id AND k.rk <= 10 GROUP BY u.user_id"""

COHORT_REPORT_TEXT_IDS_SQL = f"""WITH r AS ({FRIEND_RECOMMENDATIONS_TEXT_IDS_SQL})
SELECT c.position, CAST(c.user_id AS VARCHAR) AS user_id,
       'User ' || c.user_id || ': ' || CASE WHEN coalesce(len(r.recommendations), 0) > 0
         THEN array_to_string(r.recommendations, ',') ELSE 'No recommendations found' END AS line
FROM report_cohort c LEFT JOIN r ON r.user_id = CAST(c.user_id AS VARCHAR)"""

ADJACENCY_QUALITY_SQL = f"""WITH {ADJACENCY_CTE},
q_l AS (SELECT line_id, s, fields, {strip_sql('fields[1]')} AS u
        FROM (SELECT line_id, s, string_split(s, chr(9)) AS fields
              FROM (SELECT line_id, {strip_sql('line')} AS s FROM friend_lines))),
q_c AS (SELECT
          CASE WHEN s = '' THEN 'blank'
               WHEN NOT (regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL) THEN 'bad_user'
               WHEN len(fields) >= 3 THEN 'field_count' END AS issue,
          CASE WHEN s <> '' AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
                    AND len(fields) = 2
               THEN list_transform(string_split(fields[2], ','), lambda x: {strip_sql('x')}) END AS items
        FROM q_l),
listed AS (SELECT DISTINCT user_id, f FROM adj_e WHERE user_id <> f),
c AS (SELECT
  (SELECT count(*) FROM q_c WHERE issue = 'blank') AS blank,
  (SELECT count(*) FROM q_c WHERE issue = 'bad_user') AS bad_user,
  (SELECT count(*) FROM q_c WHERE issue = 'field_count') AS field_count,
  (SELECT coalesce(sum(len(list_filter(items, lambda x: x = ''))), 0) FROM q_c) AS empty_item,
  (SELECT coalesce(sum(len(list_filter(items, lambda x: x <> '' AND NOT regexp_full_match(x, '[0-9]+')))), 0)
     FROM q_c) AS bad_item,
  (SELECT count(*) FROM adj_e) - (SELECT count(*) FROM (SELECT DISTINCT line_id, f FROM adj_e)) AS repeated_friend,
  (SELECT count(*) FROM adj_e WHERE f = user_id) AS self_friend,
  (SELECT count(*) FROM (SELECT user_id FROM adj GROUP BY user_id HAVING count(*) > 1)) AS split_user,
  (SELECT count(*) FROM listed l WHERE NOT EXISTS
     (SELECT 1 FROM listed r WHERE r.user_id = l.f AND r.f = l.user_id)) AS one_sided)
SELECT 'blank' AS issue, CAST(blank AS BIGINT) AS n FROM c
UNION ALL SELECT 'bad_user', CAST(bad_user AS BIGINT) FROM c
UNION ALL SELECT 'field_count', CAST(field_count AS BIGINT) FROM c
UNION ALL SELECT 'empty_item', CAST(empty_item AS BIGINT) FROM c
UNION ALL SELECT 'bad_item', CAST(bad_item AS BIGINT) FROM c
UNION ALL SELECT 'repeated_friend', CAST(repeated_friend AS BIGINT) FROM c
UNION ALL SELECT 'self_friend', CAST(self_friend AS BIGINT) FROM c
UNION ALL SELECT 'split_user', CAST(split_user AS BIGINT) FROM c
UNION ALL SELECT 'one_sided', CAST(one_sided AS BIGINT) FROM c"""

ADJACENCY_QUARANTINE_SQL = f"""WITH q_l AS (
  SELECT line_id, line, s, fields, {strip_sql('fields[1]')} AS u
  FROM (SELECT line_id, line, s, string_split(s, chr(9)) AS fields
        FROM (SELECT line_id, line, {strip_sql('line')} AS s FROM friend_lines))),
q_c AS (SELECT line_id, line,
          CASE WHEN s = '' THEN 'blank'
               WHEN NOT (regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL) THEN 'bad_user'
               WHEN len(fields) >= 3 THEN 'field_count' END AS issue
        FROM q_l)
SELECT line_id, issue, line FROM q_c WHERE issue IS NOT NULL"""
