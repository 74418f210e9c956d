"""Allowing or blocking pages by their URL, with trust spread over the links between hosts.

Rules name a host and the beginning of a path and hold for all subdomains; the longest that
fits a URL decides. For URLs that no rule fits, their host decides. Hosts of whose pages the
rules allow more than half are trusted seeds, those of which they block more than half are
blocked seeds. Trust follows links, as in personalised PageRank: who is linked from trusted hosts is trusted.
Distrust runs against them: who links to blocked hosts is distrusted, by the share of its own
links that lead there and however many others do the same. A host whose distrust exceeds its
trust by more than a threshold is blocked.

All of it is joins and aggregates on hosts, which are far fewer than pages.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table

LINK = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*["']?([^"'\s>]+)"""
#: Only a link that begins like this names a host; others stay on their own, whatever they hold further on.
NAMES_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"


#: The crawl's present rules.
RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_of(url: str | Column) -> Column:
    """What follows the first `://` up to a slash, question mark or hash, A-Z lower-cased; empty if there is none."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to a question mark or hash."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """`host`, `path`, and `rule` and `verdict` of the longest rule that fits, for each URL that has one."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("parent"), F.col("path").alias("start"), "verdict")
    fits = urls.select("host", "path", F.explode(parents).alias("parent")).join(rules, "parent").where(F.col("path").startswith(F.col("start")))
    rule = F.concat("parent", "start")
    best = F.max_by(F.struct(rule.alias("rule"), "verdict"), F.struct(F.length(rule), rule, "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*")


def host_links(pages: DataFrame) -> DataFrame:
    """`source`, `target` and `pages` that link from one host to the other; links without a host stay on their own."""
    links = F.regexp_extract_all("html", F.lit(LINK), 1)
    whole = lambda u: F.when(F.startswith(u, F.lit("//")), F.concat(F.lit(":"), u)).otherwise(u)
    targets = F.array_distinct(F.transform(links, lambda u: F.when(u.rlike(NAMES_HOST), host_of(whole(u))).otherwise("")))
    found = pages.select(host_of("url").alias("source"), targets.alias("targets"))
    # Counted per host and list of targets first: most pages of a host link to the same ones.
    found = found.groupBy("source", "targets").agg(F.count("source").alias("pages")).select("source", F.explode("targets").alias("target"), "pages")
    found = found.withColumn("target", F.when(F.col("target") == "", F.col("source")).otherwise(F.col("target")))
    return found.groupBy("source", "target").agg(F.sum("pages").alias("pages"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 0.01) -> DataFrame:
    """`host`, `trust` and `distrust` after both have settled to `precision`.

    `seeds` has `host`, `trust` and `distrust`, each 0 to 1. In every round a host keeps 1 - damping
    of its seed. It gets the damped trust of the hosts that link to it, divided by their links, and
    the damped mean distrust of those that it links to; one without links keeps its own. Distrust
    is thus 0 to 1, and 1 everywhere if all hosts are seeds.
    """
    total = links.groupBy("source").agg(F.sum("pages").alias("total"))
    shares = links.join(total, "source").withColumn("share", F.col("pages") / F.col("total"))
    forward = shares.select(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("host"), "share")
    back = shares.select(F.lit("distrust").alias("kind"), F.col("target").alias("from"), F.col("source").alias("host"), "share")
    ends = seeds.join(total, seeds["host"] == total["source"], "left_anti").select(F.lit("distrust"), "host", seeds["host"], F.lit(1.0))
    edges = forward.union(back).union(ends)
    edges = stored(edges, "host-links")
    kinds = F.explode(F.array(F.struct(F.lit("trust").alias("kind"), F.col("trust").alias("seed")), F.struct(F.lit("distrust").alias("kind"), F.col("distrust").alias("seed"))))
    scores = stored(seeds.select("host", kinds.alias("x")).select("host", "x.*", F.col("x.seed").alias("score")), "host-scores")
    moved = 1.0
    while moved > precision:
        gained = scores.select("kind", F.col("host").alias("from"), "score").join(edges, ["kind", "from"]).groupBy("kind", "host").agg(F.sum(F.col("score") * F.col("share")).alias("gained"))
        score = F.lit(1 - damping) * F.col("seed") + F.lit(damping) * F.coalesce("gained", F.lit(0.0))
        scores = stored(scores.join(gained, ["kind", "host"], "left").select("host", "kind", "seed", score.alias("score"), F.abs(score - F.col("score")).alias("moved")), "host-scores")
        moved = scores.agg(F.max("moved")).first()[0] or 0.0
    return scores.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 0.05) -> DataFrame:
    """`page_id`, `host`, `path`, `rule` (null if none fits), `verdict`, and the host's `trust` and `distrust`.

    `pages` has `page_id`, `url` and `html`. URLs that are null or have no `://` have an empty host
    and path; like those of hosts without any link or rule, they are allowed.
    """
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    counted = urls.groupBy("host", "path").agg(F.count("host").alias("pages"))
    ruled = stored(counted.join(fitting_rules(counted, rules), ["host", "path"], "left"), "ruled-urls")
    pages_with = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("pages")).otherwise(0))
    most = lambda verdict: (2 * pages_with(verdict) > F.sum("pages")).cast("double")
    links = host_links(pages)
    seeds = ruled.groupBy("host").agg(most("allow").alias("trust"), most("block").alias("distrust"))
    linked = stored(links, "links")
    others = linked.select(F.col("target").alias("host")).distinct().join(seeds, "host", "left_anti")
    # What is still to come after a round is at most damping / (1 - damping), about six, times its distrust's last move.
    hosts = spread(seeds.union(others.select("host", F.lit(0.0), F.lit(0.0))), linked, precision=max(threshold / 50, 1e-6))
    bad = F.coalesce(F.col("distrust") - F.col("trust") > threshold, F.lit(False))
    verdicts = ruled.drop("pages").join(hosts, "host").withColumn("verdict", F.coalesce("verdict", F.when(bad & (F.col("host") != ""), "block").otherwise("allow")))
    return urls.join(verdicts, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages under the crawl's present rules."""
    rules = F.inline(F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in rule._asdict().items())) for rule in RULES)))
    return judge_urls(table(spark, folder, "pages"), spark.range(1).select(rules))
