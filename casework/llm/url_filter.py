"""URL filtering by rules and, where no rule applies, by links between hosts.

Hosts whose pages the rules allow are trusted, hosts whose pages they block are not.
Trust follows links (a site is as good as those that link to it), distrust follows
them backwards (who links to bad sites is suspect). Both are personalised PageRanks
over host edges. A host is blocked if it has more distrust than trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from casework.llm.texts import stored

#: Share of a host's rank that it passes on.
DAMPING = 0.85
#: Ranks are passed on until their changes in one round add up to less than this and reach no further host.
TOLERANCE = 0.01
#: A host is allowed while its trust is at least this multiple of its distrust.
LEAST_TRUST = 1.0

#: Domains under which anybody can register a host, as a pattern: general labels below a country's own domain.
PUBLIC_SUFFIX = r"(ac|co|com|edu|gob|gouv|gov|gv|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z][a-z]"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Allow or block a host, its subdomains included, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The rule that applies as a struct of ``rule`` and ``verdict``, null if none does. The longest wins."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame, public_suffix: str = PUBLIC_SUFFIX) -> DataFrame:
    """Edges between hosts with the number of links: ``source``, ``target``, ``links``.

    ``pages`` has ``host`` and ``html``. Besides the links in the pages, a host and
    the domain above it count as linked both ways, as one owner runs them. A domain that
    matches ``public_suffix`` has no owner and links nothing.
    """
    found = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?([a-z]+://[^"'\s>]+)"""), F.lit(1)))
    linked = pages.select(F.col("host").alias("source"), found.alias("url")).select("source", url_host(F.col("url")).alias("target"))
    hosts = pages.select("host").union(linked.select("target")).distinct()
    above = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    owned = hosts.select(F.col("host").alias("low"), above.alias("high")).where(
        (F.col("high") != "") & ~F.col("high").rlike(f"^({public_suffix})$")
    )
    owned = owned.select(F.explode(F.array(F.struct("low", "high"), F.struct(F.col("high").alias("low"), F.col("low").alias("high")))).alias("e"))
    every = linked.union(owned.select("e.low", "e.high")).where("source != '' and target != '' and source != target")
    return every.groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of several kinds at once: ``kind``, ``host``, ``rank``.

    ``edges`` has ``kind``, ``source``, ``target`` and ``links``; ``seeds`` has ``kind``,
    ``host`` and ``weight``. The weights of a kind are brought to a sum of one.
    """
    sums = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = stored(seeds.join(sums, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("seed")), "seeds")
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    shares = edges.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("all_links")).alias("share")
    )
    shares = stored(shares, "link_shares")
    restart = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("rank"))
    ranks = seeds.withColumnRenamed("seed", "rank")
    none, change = F.lit(0.0), F.abs(F.col("rank") - F.col("before"))
    while True:
        passed = shares.join(ranks, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank")
        )
        new = passed.unionByName(restart).withColumn("before", none)
        old = ranks.select("kind", "host", none.alias("rank"), F.col("rank").alias("before"))
        both = new.unionByName(old).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))
        seen = Observation()
        reached = F.count_if((F.col("before") == 0) & (F.col("rank") > 0))
        ranks = stored(both.observe(seen, F.sum(change).alias("change"), reached.alias("reached")), "ranks").drop("before")
        if (seen.get["change"] or 0) < TOLERANCE and not seen.get["reached"]:
            return ranks


def judge_urls(pages: DataFrame, rules: Sequence[Rule], public_suffix: str = PUBLIC_SUFFIX) -> DataFrame:
    """The verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not read. A rule
    decides where one applies. Elsewhere the host's ranks do; a host that neither trust
    nor distrust reaches is allowed, and so is a page without a host. Hosts under one
    ``public_suffix`` (a pattern; add the domains of hosting services to it) are strangers to each other.
    Repeated rows are all judged, and an empty table gives an empty result.
    """
    url = F.col("url").cast("string")
    parsed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), F.col("html").cast("string"))
    ruled = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))

    seeds = (
        ruled.where("found is not null")
        .groupBy(F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    links = stored(host_edges(parsed, public_suffix), "host_edges")
    edges = links.select(F.lit("trust").alias("kind"), "source", "target", "links").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("source"), "links")
    )
    ranks = spread(edges, seeds).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )
    judged = ruled.drop("html").join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_links = F.when(F.col("trust") >= LEAST_TRUST * F.col("distrust"), "allow").otherwise("block")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_links).alias("verdict"), "trust", "distrust",
    )
