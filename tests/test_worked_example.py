"""Formulas pinned on the ten-row worked example (values derived by hand from the definitions)."""

import pytest
from pyspark.sql import functions as F

from basketflow.operators import features, prepare, rules
from tests.helpers import WORKED, as_dict, purchases


@pytest.fixture(scope="module")
def rows(spark):
    return purchases(spark, WORKED)


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([("1",), ("2",), ("3",)], "customer_id string")


def triples(df):
    return {(r.customer_id, r.article_id): round(r.score, 2) for r in df.collect()}


def test_order_history(rows):
    assert triples(rules.order_history(rows)) == {("1", "10"): 0, ("1", "30"): -2, ("2", "20"): 0, ("3", "20"): 0}


def test_order_history_decay(rows):
    got = triples(rules.order_history_decay(rows))
    assert got == {("1", "10"): 161612.65, ("1", "30"): 117225.68, ("1", "20"): 76246.62,
                   ("2", "20"): 201194.95, ("2", "10"): 19824.57, ("3", "20"): 384496.54}


def test_item_pair(rows):
    got = triples(rules.item_pair(rows))
    assert got == {("1", "10"): 2, ("1", "20"): 2, ("2", "10"): 2, ("2", "20"): 2, ("3", "10"): 2}


def test_item_similarity(rows):
    assert rules.item_similarity(rows).count() == 0
    sim = rules.item_similarity(rows, min_neighbours=1)
    got = {(r.article_id, r.neighbour_id): round(r.weight, 6) for r in sim.collect()}
    assert got == {("10", "10"): 0.304454, ("10", "20"): 1.847626, ("10", "30"): 0.434934, ("20", "10"): 1.643349,
                   ("20", "20"): 3.318199, ("20", "30"): 0.621335, ("30", "10"): 1.012776, ("30", "20"): 0.559201}


def test_group_sale_trend_empty(rows, targets):
    groups = targets.withColumn("g", F.lit(1))
    assert rules.group_sale_trend(rows, targets, groups, ["g"]).count() == 0


def test_popular(rows, targets):
    u = rules.popular_items(rows, 12, True)
    assert as_dict(u, ["article_id"], "score") == {"20": 3, "10": 2, "30": 1}
    r = rules.popular_items(rows, 12, False)
    assert as_dict(r, ["article_id"], "score") == {"20": 6, "10": 3, "30": 1}
    fan = rules.popular(rows, targets)
    assert fan.count() == 9


def test_popular_decay(rows, targets):
    got = rules.popular_decay(rows, targets).filter(F.col("customer_id") == "1")
    assert {r.article_id: round(r.score, 2) for r in got.collect()} == {"20": 661938.12, "10": 181437.22, "30": 117225.68}


def test_sale_trend(rows, targets):
    got = rules.sale_trend(rows, targets).filter(F.col("customer_id") == "1").collect()
    assert [(r.article_id, r.score) for r in got] == [("20", 1.0)]


def test_temporal_split(rows):
    got = {r.customer_id: r.labels for r in prepare.label_lists(rows, "2020-09-16", "2020-09-23").collect()}
    assert got == {"1": ["30", "10"], "2": ["20", "20"], "3": ["20", "20"]}


def test_week_features(rows):
    ws = features.week_sale(rows)
    w1 = ws.filter(F.col("week") == 1)
    assert as_dict(w1, ["article_id"], "sale") == {"10": 1, "20": 4, "30": 1}
    assert as_dict(w1, ["article_id"], "lw_sale") == {"10": 1, "20": 2, "30": 0}
    ps = features.period_sale(rows, days=7).filter(F.col("week") == 1)
    assert {r.article_id: (r.sale, r.rank, round(r.share, 6)) for r in ps.collect()} == {
        "20": (5, 1, round(5 / 7, 6)), "10": (1, 2, round(1 / 7, 6)), "30": (1, 2, round(1 / 7, 6))}
    fs = features.full_sale(rows).filter(F.col("week") == 1)
    assert as_dict(fs, ["article_id"], "full_sale") == {"10": 3, "20": 6, "30": 1}
    rr = features.repurchase_ratio(rows).filter(F.col("week") == 1)
    got = as_dict(rr, ["article_id"], "ratio", 5)
    assert got == {"10": 0.5, "20": round(2 / 3, 5), "30": 0.0}
    pop = features.popularity(rows).filter(F.col("week") == 1)
    assert as_dict(pop, ["article_id"], "popularity") == {"10": 1.14359, "20": 2.878968, "30": 0.333333}
