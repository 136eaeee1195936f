"""Allow or block web pages by URL rules and by trust that spreads over links between hosts.

Everything here is DataFrame expressions: no page leaves the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.ordering import materialize
from leadforge.session import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` for pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)``: counted links from pages of one host to another host."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target")
    linked = pages.select("host", targets).withColumn("target", F.translate("target", UPPER, LOWER))
    return linked.where("host <> '' and target <> host").groupBy(F.col("host").alias("source"), "target").agg(
        F.count(F.lit(1)).alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of ``trust`` along links and of ``distrust`` against them.

    ``seeds`` has ``host``, ``trusted`` and ``blocked`` (0 or 1).  Both ranks start from their own
    seeds, each holding an equal share of 1; rank that reaches a host without further links is
    dropped.  Returns ``(host, trust, distrust)`` for hosts with any rank.  A step changes the sum
    of ranks by at most ``damping`` times the last change, so the change falls below ``tolerance``.
    """
    arcs = links.select(F.lit("trust").alias("kind"), "source", "target", "links").union(
        links.select(F.lit("distrust"), "target", "source", "links"))
    out = arcs.groupBy("kind", "source").agg(F.sum("links").alias("out"))
    arcs = materialize(arcs.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("out")).alias("share")))
    marked = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trusted", F.lit("distrust"), "blocked"))
                          .alias("kind", "seed")).where("seed > 0")
    totals = marked.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    start = materialize(marked.join(F.broadcast(totals), "kind").select("kind", "host", (1 / F.col("n")).alias("rank")))
    ranks = start
    while True:
        moved = ranks.withColumnRenamed("host", "source").join(arcs, ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
        parts = start.withColumn("rank", F.col("rank") * (1 - damping)).union(moved).withColumn("old", F.lit(0.0)).union(
            ranks.select("kind", "host", F.lit(0.0), F.col("rank")))
        both = materialize(parts.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old")))
        change = both.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = both.drop("old").where("rank > 0")
        if change is None or change < tolerance:
            break
    value = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(value("trust"), value("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, seed_share: float = 0.5) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Other pages are blocked if their host has more distrust than
    trust, and allowed otherwise, so hosts that no seed reaches stay.  A host is a trusted (blocked)
    seed if rules allow (block) more than ``seed_share`` of its pages.  Null URLs and URLs without
    ``://`` have an empty host and path, fit no rule and are allowed.  Null HTML has no links.
    """
    placed = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    ruled = placed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host <> ''").groupBy("host").agg(
        (share("allow") > seed_share).cast("int").alias("trusted"),
        (share("block") > seed_share).cast("int").alias("blocked"))
    ranks = propagate(host_links(placed), seeds)
    worse = ranks.where("distrust > trust").select("host", F.lit("block").alias("spread"))
    return ruled.drop("html", "url").join(worse, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "spread", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every URL of the ``pages`` table."""
    return judge_pages(spark.read.parquet(table_path(sf_dir, "pages")))
