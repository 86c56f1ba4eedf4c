"""URL filters: rules for hosts and paths, and trust that spreads over links where no rule fits.

A rule names a host and the beginning of a path. It fits the host and all its
subdomains; the longest fitting rule decides.

Where none fits, the host's place in the link graph decides. Hosts get trust for the
share of their pages that rules allow and distrust for the share that they block, as if
each had one more page that no rule knows, so that a single page says little.
Trust flows along links to the hosts linked to (personalised PageRank); distrust flows
against them, to the hosts that link to distrusted ones. A host with ``MIN_DISTRUST``
more distrust than trust is blocked. Neither number depends on the size of the graph.

Everything is DataFrame and SQL functions. A page without a host fits no rule and is
allowed; null bodies have no links. Links within a host and repeated links from one
page to a host count once or not at all. Repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.storage import BROADCAST_ROWS, small_or_shuffled, stored

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
#: After so many links less than 2 % of a seed's trust is still on its way.
ROUNDS = 25
#: Half of what a host has by itself if all its pages are blocked.
MIN_DISTRUST = (1 - DAMPING) / 2
#: Hosts with more pages never have all of them in one task.
HOT_PAGES = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _add_host_columns(pages: DataFrame, hosts: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Adds the columns of ``hosts`` (one row a host, with its ``n_pages``) to the pages.

    Beyond ``broadcast_rows`` hosts, only those with many pages are broadcast. They
    are few, at most one for ``HOT_PAGES`` pages; the others are joined by a shuffle.
    """
    if hosts.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return pages.join(F.broadcast(hosts.drop("n_pages")), "host", "left")
    hot, others = hosts.filter(F.col("n_pages") > HOT_PAGES), hosts.filter(F.col("n_pages") <= HOT_PAGES)
    of_hot = pages.join(F.broadcast(hot.drop("n_pages")), "host")
    rest = pages.join(F.broadcast(hot.select("host")), "host", "left_anti")
    return of_hot.unionByName(rest.join(others.drop("n_pages"), "host", "left"))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``host``, ``path`` and the fitting rule, a struct of (rule, verdict), to pages of (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = stored(pages.filter("host <> ''").groupBy("host").agg(F.count("*").alias("n_pages")), "hosts")
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = hosts.select("host", "n_pages", F.explode(ends).alias("rule_host")).join(small_or_shuffled(rules), "rule_host")
    text = F.concat("rule_host", "rule_path")
    rule = F.struct((-F.length(text)).alias("order"), text.alias("rule"), "verdict", "rule_path")
    by_host = fitting.groupBy("host", "n_pages").agg(F.sort_array(F.collect_set(rule)).alias("_rules"))  # few: a rule for each end of the host
    joined = _add_host_columns(pages, stored(by_host, "host-rules"))
    best = F.get(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["rule_path"])), F.lit(0))
    return joined.select("page_id", "host", "path", best["rule"].alias("rule"), best["verdict"].alias("verdict"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts as (host, to, n_pages), read from the pages' bodies."""
    host, _ = host_and_path(F.col("url"))
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), lambda to: F.translate(to, _UPPER, _LOWER)))
    links = pages.select(host.alias("host"), F.explode(targets).alias("to")).filter("host <> '' AND host <> to")
    return links.groupBy("host", "to").agg(F.count("*").alias("n_pages"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """What each host has of the seeds' mass after it has flowed along the links.

    Several masses spread at once, told apart by ``kind``: seeds are (kind, host, mass),
    links (kind, host, to, n_pages). A host passes on the share DAMPING, split by the
    number of linking pages. What reaches a host without links stays there.
    """
    out = links.groupBy("kind", "host").agg(F.sum("n_pages").alias("_all"))
    shares = links.join(small_or_shuffled(out), ["kind", "host"]).select("kind", "host", "to", (DAMPING * F.col("n_pages") / F.col("_all")).alias("_share"))
    shares = stored(shares, "link-shares")
    flow = stored(seeds.filter("mass > 0").select("kind", "host", (F.col("mass") * (1 - DAMPING)).alias("mass")), "trust")
    total = flow
    for _ in range(ROUNDS):
        moved = shares.join(small_or_shuffled(flow), ["kind", "host"]).groupBy("kind", "to").agg(F.sum(F.col("mass") * F.col("_share")).alias("mass"))
        flow = stored(moved.select("kind", F.col("to").alias("host"), "mass"), "trust")
        if flow.isEmpty():
            break
        total = total.unionByName(flow)
    return total.groupBy("kind", "host").agg(F.sum("mass").alias("mass"))


def host_trust(judged: DataFrame, links: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of each host that any reaches, with its ``n_pages``."""
    hosts = judged.filter("host <> ''").groupBy("host").agg(
        F.count("*").alias("n_pages"), *(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in (ALLOW, BLOCK)))
    hosts = stored(hosts, "seeds")
    parts = F.array(*(F.struct(F.lit(v).alias("kind"), "host", (F.col(v) / (F.col("n_pages") + 1)).alias("mass")) for v in (ALLOW, BLOCK)))
    links = stored(links, "links")
    there = links.select(F.lit(ALLOW).alias("kind"), "host", "to", "n_pages")
    back = links.select(F.lit(BLOCK).alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "n_pages")
    found = spread(hosts.select(F.inline(parts)), there.unionByName(back))
    sums = (F.sum(F.when(F.col("kind") == v, F.col("mass")).otherwise(0)).alias(name) for v, name in ((ALLOW, "trust"), (BLOCK, "distrust")))
    return found.groupBy("host").agg(*sums).join(hosts.select("host", "n_pages"), "host", "left").na.fill(0)


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allows or blocks every page of (page_id, url, html): (page_id, host, path, rule, verdict).

    ``rules`` holds (verdict, rule_host, rule_path). ``rule`` is null where the host's trust decided.
    """
    judged = stored(apply_rules(pages, rules), "judged-pages")
    trust = host_trust(judged, host_links(pages))
    blocked = trust.filter(F.col("distrust") - F.col("trust") >= MIN_DISTRUST).select("host", "n_pages", F.lit(BLOCK).alias("_by_links"))
    joined = _add_host_columns(judged, stored(blocked, "blocked-hosts"))
    return joined.select("page_id", "host", "path", "rule", F.coalesce("verdict", "_by_links", F.lit(ALLOW)).alias("verdict"))
