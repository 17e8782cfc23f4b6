"""Allow or block web pages by rules, and by what links say about hosts no rule decides.

Hosts with allowed pages are trusted seeds and hosts with blocked pages are distrusted
ones. Trust follows links forwards: who a trusted host links to is likely fine. Distrust
follows them backwards: who links to a bad host is suspect. Both are personalised PageRank
on the graph of hosts, and a host is blocked if distrust makes up too much of the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.session import checkpoint_dir

#: Copies of each host's rank, so that a host with very many links is spread over tasks.
SALTS = 8

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and for paths that start with ``path``."""

    host: str
    path: str
    allow: bool


def _salt(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """A struct with the ``rule`` and ``allow`` of the longest rule that fits, or null."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(len(r.host)).alias("host_length"),
                               F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))) for r in rules]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<rule: string, allow: boolean>")


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target, weight``: between different hosts, the number of pages that link.

    A host also links with its parent domain (the name without its first label) where that
    has pages too, both ways, as one owner answers for both.
    """
    found = (pages.select(url_host(F.col(url_col)).alias("source"),
                          F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(_LINKED_HOST), 1)).alias("targets"))
             .select("source", F.explode("targets").alias("target")).withColumn("target", _lower(F.col("target"))))
    hosts = pages.select(url_host(F.col(url_col)).alias("host")).distinct()
    parents = hosts.select(F.col("host").alias("child"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("host")) \
        .join(hosts, "host")
    family = parents.select(F.explode(F.array(F.struct(F.col("child").alias("source"), F.col("host").alias("target")),
                                              F.struct(F.col("host").alias("source"), F.col("child").alias("target")))).alias("e"))
    return (found.unionByName(family.select("e.*")).where((F.col("source") != F.col("target")) & (F.col("source") != ""))
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight")))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = 15, damping: float = 0.85) -> DataFrame:
    """``host, trust, distrust`` for every host that either reaches.

    ``seeds`` has ``host, good, bad``: the weight with which a walk starts at a host. Trust
    walks along ``links`` and distrust against them; at every step a walk restarts at its
    seeds with probability 1 - ``damping``.
    """
    checkpoint_dir(links.sparkSession)
    ways = links.select("weight", F.explode(F.array(
        F.struct(F.lit("trust").alias("walk"), F.col("source").alias("host"), F.col("target").alias("to")),
        F.struct(F.lit("distrust").alias("walk"), F.col("target").alias("host"), F.col("source").alias("to")))).alias("e")) \
        .select("e.*", "weight").checkpoint()
    leaving = ways.groupBy("walk", "host").agg(F.sum("weight").alias("leaving"))
    totals = seeds.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    start = seeds.select("host", F.explode(F.map_from_arrays(
        F.array(F.lit("trust"), F.lit("distrust")),
        F.array(F.col("good") / (totals.good or 1), F.col("bad") / (totals.bad or 1)))).alias("walk", "rank")) \
        .where(F.col("rank") > 0).select("walk", "host", "rank").checkpoint()
    rank = start
    restart = start.withColumn("rank", F.col("rank") * (1 - damping))
    ways = ways.withColumn("salt", F.pmod(F.xxhash64("to"), _salt(SALTS)))
    for done in range(1, rounds + 1):
        sent = (rank.join(leaving, ["walk", "host"]).select("walk", "host", (F.col("rank") / F.col("leaving") * damping).alias("part"),
                                                            F.explode(F.sequence(_salt(0), _salt(SALTS - 1))).alias("salt"))
                .join(ways, ["walk", "host", "salt"]).select("walk", F.col("to").alias("host"), (F.col("part") * F.col("weight")).alias("rank")))
        rank = sent.unionByName(restart).groupBy("walk", "host").agg(F.sum("rank").alias("rank"))
        if done % 3 == 0 or done == rounds:
            rank = rank.checkpoint()
    of = lambda walk: F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("rank"))), F.lit(0.0)).alias(walk)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[UrlRule], block_from: float = 0.5, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust``: allow or block, for every row.

    The longest fitting rule decides (among equally long ones, that of the longer host).
    Otherwise the host does: ``distrust`` is distrust's share of its trust and distrust, and
    from ``block_from`` on it is blocked; hosts that neither reaches have 0 and are allowed.
    A url that is null or has no ``://`` has an empty host and path, and is allowed. Null
    html has no links; repeated rows each get their verdict.
    """
    checkpoint_dir(pages.sparkSession)
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path")) \
        .withColumn("best", best_rule(F.col("host"), F.col("path"), rules)) \
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.allow").alias("allow"))
    seeds = (parsed.where(F.col("allow").isNotNull()).groupBy("host")
             .agg(F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad")))
    reached = spread_trust(host_links(pages, url_col, html_col), seeds)
    share = reached.select("host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust")).checkpoint()
    distrust = F.coalesce("distrust", F.lit(0.0))
    return (parsed.join(share, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.when(F.coalesce("allow", distrust < block_from), "allow").otherwise("block").alias("verdict"),
                    distrust.alias("distrust")))
