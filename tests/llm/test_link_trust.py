"""URL rules and link trust against plain Python. All pages are made up for the tests."""

import re

import numpy as np
import pytest

from basketflow.llm import link_trust

RULES = [("allow", "good.org", "/"), ("block", "shop.good.org", "/ads"), ("block", "bad.com", "/"), ("allow", "bad.com", "/helpdesk/")]
HOSTS = ["good.org", "shop.good.org", "a.bad.com", "friend.net", "farm.net", "fan.net", "lone.net"]
LINKS = {"good.org": ["friend.net", "lone.net"], "farm.net": ["a.bad.com"], "fan.net": ["farm.net", "friend.net", "good.org"], "friend.net": ["fan.net"]}
SCHEMA = "page_id long, url string, html string, host string, rule string, n_pages string"


def pages():
    rows = []
    for host in HOSTS:
        for path in ("/", "/ads/1?x=/help/", "/help/#top", "/more"):
            links = "".join(f"<A class='x' HREF='https://{to.upper()}/some'>x</a> <a href=//{to}>again</a>" for to in LINKS.get(host, []))
            rows.append((len(rows), f"https://{host.title()}{path}", f'<a href="/in">in</a><p title="//lone.net">{links}'))
    rows += [(100, None, "<a href='//good.org'>"), (101, "no address", None), (102, "http://good.org.evil.net", None), (103, "http://", ""), (103, "http://", "")]
    return [(*row, "clash", "clash", "clash") for row in rows]


def plain_rule(host, path):
    fitting = [(len(h + p), h + p, verdict) for verdict, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fitting)[1:] if fitting else (None, None)


def plain_flow(seeds, links):
    """Personalised PageRank by repeated multiplication."""
    hosts = sorted({*seeds, *(h for pair in links for h in pair)})
    matrix = np.zeros((len(hosts), len(hosts)))
    for (start, end), pages in links.items():
        matrix[hosts.index(end), hosts.index(start)] = pages / sum(n for (other, _), n in links.items() if other == start)
    seed = np.array([seeds.get(h, 0.0) for h in hosts]) * (1 - link_trust.DAMPING)
    mass = seed
    for _ in range(link_trust.ROUNDS):
        mass = seed + link_trust.DAMPING * matrix @ mass
    return dict(zip(hosts, mass))


@pytest.mark.parametrize("broadcast_rows, hot_pages", [(1_000_000, 1_000_000), (0, 3), (0, 100)])
def test_verdicts_equal_plain_rules_and_flows(spark, monkeypatch, broadcast_rows, hot_pages):
    monkeypatch.setattr(link_trust._add_host_columns, "__defaults__", (broadcast_rows,))
    monkeypatch.setattr(link_trust, "HOT_PAGES", hot_pages)
    monkeypatch.setattr(link_trust, "ROUNDS", 4)
    rows = pages()
    got = link_trust.judge(spark.createDataFrame(rows, SCHEMA), link_trust.rule_table(spark, RULES)).collect()
    assert sorted(row["page_id"] for row in got) == sorted(row[0] for row in rows)

    parts = {page: re.match(r"[^:]*://([^/?#]*)([^?#]*)", url or "") for page, url, *_ in rows}
    parts = {page: (found[1].lower(), found[2]) if found else ("", "") for page, found in parts.items()}
    judged = {page: plain_rule(*address) for page, address in parts.items()}
    links = {(start, end): 4 for start, ends in LINKS.items() for end in ends}

    def seeds(verdict):
        of = {host: [judged[page][1] for page, (other, _) in parts.items() if other == host] for host, _ in parts.values()}
        return {host: found.count(verdict) / (len(found) + 1) for host, found in of.items()}

    trust = plain_flow(seeds("allow"), links)
    distrust = plain_flow(seeds("block"), {(end, start): n for (start, end), n in links.items()})
    by_links = {host: "block" if distrust[host] - trust[host] >= link_trust.MIN_DISTRUST else "allow" for host in trust}
    for row in got:
        rule, verdict = judged[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (*parts[row["page_id"]], rule)
        assert row["verdict"] == (verdict or by_links[row["host"]])
    verdicts = {row["host"]: row["verdict"] for row in got}
    assert verdicts["farm.net"] == "block" and verdicts["friend.net"] == verdicts["lone.net"] == verdicts["fan.net"] == "allow"


def test_no_pages_and_no_links(spark):
    rules = link_trust.rule_table(spark, RULES)
    assert link_trust.judge(spark.createDataFrame([], SCHEMA), rules).count() == 0
