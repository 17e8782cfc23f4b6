"""SQL fragments for DuckDB check queries (used by tests as independent oracles)."""

from textgraph.functions.text import WS


def strip_sql(x: str) -> str:
    """DuckDB expression stripping Unicode whitespace from both ends of ``x``."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


# Adjacency lines parsed into (line_id, user_id, friends) and exploded to (line_id, user_id, f, pos).
ADJACENCY_CTE = f"""
adj_s AS (SELECT line_id, {strip_sql('line')} AS s FROM friend_lines),
adj_f AS (SELECT line_id, string_split(s, chr(9)) AS fields FROM adj_s WHERE s <> ''),
adj_u AS (
  SELECT line_id, fields, {strip_sql('fields[1]')} AS u FROM adj_f),
adj AS (
  SELECT line_id,
         TRY_CAST(u AS BIGINT) AS user_id,
         CASE WHEN len(fields) = 2 THEN
           list_transform(
             list_filter(list_transform(string_split(fields[2], ','), lambda x: {strip_sql('x')}),
                         lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
             lambda x: CAST(x AS BIGINT))
         ELSE CAST([] AS BIGINT[]) END AS friends
  FROM adj_u
  WHERE regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL),
adj_e AS (
  SELECT line_id, user_id, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM adj),
adj_users AS (SELECT user_id FROM adj UNION SELECT f FROM adj_e),
adj_blocked AS (SELECT DISTINCT least(user_id, f) AS a, greatest(user_id, f) AS b FROM adj_e),
adj_wedges AS (
  SELECT least(x.f, y.f) AS a, greatest(x.f, y.f) AS b, x.user_id AS via
  FROM adj_e x JOIN adj_e y ON x.line_id = y.line_id AND x.pos < y.pos),
adj_mutual AS (
  SELECT a, b, count(*) AS mutual FROM adj_wedges
  WHERE NOT EXISTS (SELECT 1 FROM adj_blocked k WHERE k.a = adj_wedges.a AND k.b = adj_wedges.b)
  GROUP BY a, b),
adj_scores AS (
  SELECT a AS user_id, b AS candidate, mutual FROM adj_mutual
  UNION ALL SELECT b, a, mutual FROM adj_mutual WHERE a <> b),
adj_ranked AS (
  SELECT user_id, candidate, mutual,
         row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate) AS rank
  FROM adj_scores),
adj_recs AS (
  SELECT u.user_id,
         coalesce(list(r.candidate ORDER BY r.rank) FILTER (WHERE r.candidate IS NOT NULL),
                  CAST([] AS BIGINT[])) AS recommendations
  FROM adj_users u LEFT JOIN adj_ranked r ON r.user_id = u.user_id AND r.rank <= 10
  GROUP BY u.user_id),
adj_clean AS (
  SELECT DISTINCT user_id AS u, f AS v FROM adj_e WHERE user_id <> f
  UNION SELECT DISTINCT f, user_id FROM adj_e WHERE user_id <> f)
"""
