"""Judging urls by rules, and hosts without a rule by their links to trusted and blocked ones.

Trust starts at hosts that rules allow and flows along links (personalised PageRank). Distrust starts at
blocked hosts and flows against them, from a page's target to whoever links to it. A subdomain
and its parent domain count as linked, since one owner runs both.
"""

from __future__ import annotations

import string
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.session import saved

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    allow: bool


def lower_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def longest_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict (allow or block) of the longest rule that fits columns ``host`` and ``path``, else null."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):  # the last test is the outermost
        fits = (F.concat(F.lit("."), "host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, "allow" if rule.allow else "block").otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): links between different hosts of ``pages`` (host, html), and to parent domains."""
    hosts = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("to"))
    links = hosts.groupBy(F.col("host").alias("source"), lower_host(F.col("to")).alias("target")).agg(F.count("*").alias("n"))
    own = pages.select(F.col("host").alias("source")).distinct()
    own = own.withColumn("target", F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1)).withColumn("n", F.lit(1))
    parents = own.unionByName(own.select(F.col("target").alias("source"), F.col("source").alias("target"), "n"))
    return (links.unionByName(parents).where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.sum("n").alias("n")))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int | None, damping: float, tolerance: float = 1e-6) -> DataFrame:
    """(kind, host, mass): PageRank personalised to ``seeds`` (kind, host, mass), along ``links`` for kind
    trust and against them for distrust.
    """
    ways = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n")))
        .alias("w")).select("w.*")
    out = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    ways = ways.join(out, ["kind", "host"]).select("kind", "host", "to", (damping * F.col("n") / F.col("all")).alias("share"))
    ways, seeds = saved(ways), saved(seeds)
    back, ranks, before = seeds.withColumn("mass", (1 - damping) * F.col("mass")), seeds, seeds
    # Without a number of rounds, until no host is newly reached and the masses stay the same.
    for i in count(1) if rounds is None else range(1, rounds + 1):
        moved = ranks.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("mass") * F.col("share")).alias("mass"))
        ranks = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        if i % 4 == 0:
            ranks = saved(ranks)
            if rounds is None:
                both = ranks.join(before.withColumnRenamed("mass", "old"), ["kind", "host"], "left")
                change, reached = both.agg(F.sum(F.abs(F.col("mass") - F.coalesce("old", F.lit(0.0)))), F.count_if(F.col("old").isNull())).first()
                if not reached and (change or 0) <= tolerance:
                    break
                before = ranks
    return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], rounds: int | None = None, damping: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust) of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; repeated rows stay, other columns are ignored. Host and
    path of a null url or one without ``://`` are empty. A page's longest fitting rule decides; without
    one it is blocked if over ``threshold`` of what reaches its host is distrust. A host that neither
    reaches (``distrust`` is null) is allowed.
    """
    url = F.coalesce("url", F.lit(""))
    pages = pages.select("page_id", "html", lower_host(F.regexp_extract(url, _URL, 1)).alias("host"), F.regexp_extract(url, _URL, 2).alias("path"))
    name, verdict = longest_rule(rules)
    ruled = pages.select("page_id", "host", "path", name.alias("rule"), verdict.alias("verdict"))
    found = ruled.where("verdict is not null").groupBy(
        F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(F.count("*").alias("n"))
    totals = found.groupBy("kind").agg(F.sum("n").alias("all"))
    seeds = found.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("mass"))
    ranks = propagate(host_links(pages), seeds, rounds, damping)
    bad = F.sum(F.when(F.col("kind") == "distrust", F.col("mass")).otherwise(0.0))
    hosts = ranks.groupBy("host").agg((bad / F.sum("mass")).alias("distrust"))
    own = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "distrust")
