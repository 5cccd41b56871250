"""URL filters: rules for hosts and paths, and trust that spreads over links.

A page with a matching rule gets that rule's verdict.  For all others the
graph of hosts decides.  Hosts whose pages the rules mostly allow are trusted
seeds, those mostly blocked are distrusted ones.  Trust follows the links
between hosts as a personalised PageRank from the trusted seeds; distrust
follows them backwards from the blocked seeds, for who links to a blocked
host is suspect.  A host is blocked if its distrust passes a threshold and
its trust.  A host and its parent domain count as linked to each other.

All steps are DataFrame operations on one row for each pair of hosts, so a
host with a third of all pages weighs no more than another one.

Defined results: a null url, or one without ``://``, has an empty host and
path and no rule; a host without evidence is allowed; a table without pages
has no verdicts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.sources.staging import stage

#: The share of a host's score that its links pass on, and the part of the mean score below which a turn adds nothing that counts.
PASSED_ON, SETTLED = 0.7, 0.01
#: Times the mean score of all hosts from which distrust blocks.
THRESHOLD = 1.0
LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that fits ``host`` or a domain above it and begins ``path``; null if none."""
    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
    return F.coalesce(*(F.when(fits(rule), rule) for rule in sorted((r for _, r in rules), key=len, reverse=True)))


def host_links(pages: DataFrame, page: str) -> DataFrame:
    """One row for each pair of linked hosts: ``source``, ``target`` and the share of the source's links."""
    named = pages.filter("host != ''")
    written = (named.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(page, F.lit(LINK), F.lit(1)))).alias("target"))
               .select("source", F.translate("target", UPPER, LOWER).alias("target")))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    above = named.select("host").distinct().select("host", parent.alias("parent")).filter("parent != ''")
    related = above.select(F.col("host").alias("source"), F.col("parent").alias("target")).unionByName(
        above.select(F.col("parent").alias("source"), F.col("host").alias("target")))
    return written.unionByName(related).filter("source != target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, hosts: int) -> DataFrame:
    """Personalised PageRank of both kinds at once: ``kind``, ``host`` and ``score``, whose sum for a kind is 1 at most.

    ``seeds`` has ``kind`` (``trust`` or ``distrust``), ``host`` and ``seed``, its share of the restarts.
    Turns end once one adds little to the mean score of all ``hosts``.  Each passes on ``PASSED_ON`` of the last
    one at most, so their number grows with the logarithm of the hosts.
    """
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    both = forward.unionByName(backward)
    shares = both.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    edges = stage(both.join(shares, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("all_links")).alias("share")), "host-links")
    restart = seeds.select("kind", "host", (F.col("seed") * (1 - PASSED_ON)).alias("score"))
    scores = stage(restart, "host-scores")
    newly = scores  # what the last turn added: the walks of one more step
    while True:
        moved = newly.join(edges, ["kind", "host"]).groupBy("kind", F.col("target").alias("host")).agg((PASSED_ON * F.sum(F.col("score") * F.col("share"))).alias("score"))
        newly = stage(moved, "host-scores")
        scores = scores.unionByName(newly)
        if (newly.agg(F.sum("score")).first()[0] or 0) * hosts < SETTLED * THRESHOLD:
            break
    return scores.groupBy("kind", "host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The verdict on every page: its key, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``trust`` and ``distrust``.

    ``rules`` are pairs of a verdict and ``host/path``.
    """
    parsed = pages.select(key, F.translate(_part(url, 1), UPPER, LOWER).alias("host"), _part(url, 2).alias("path"), page)
    ruled = parsed.withColumn("rule", matching_rule(rules))
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r[1], r[0]), rules, F.when(F.lit(False), ""))
    hosts = stage(ruled.filter("host != ''").withColumn("verdict", by_rule).groupBy("host").agg(
        F.avg((F.coalesce("verdict", F.lit("")) == "allow").cast("int")).alias("trust"),
        F.avg((F.coalesce("verdict", F.lit("")) == "block").cast("int")).alias("distrust")), "hosts")
    kinds = hosts.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")).filter("seed > 0.5")
    totals = kinds.groupBy("kind").agg(F.sum("seed").alias("total"))
    seeds = kinds.join(totals, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("seed"))
    number = hosts.count()
    scores = spread(host_links(parsed, page), seeds, number).groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")))
    suspect = (F.col("distrust") * number > THRESHOLD) & (F.col("distrust") > F.col("trust"))
    return (ruled.drop(page).join(scores, "host", "left")
            .select(key, "host", "path", "rule", F.coalesce(by_rule, F.when(suspect, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
