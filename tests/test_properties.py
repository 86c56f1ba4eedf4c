"""Properties: independence of row order and partitioning, bounds, gate cases, no leakage, dirty input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketflow.operators import candidates, features, rules
from basketflow.plans import jobs
from basketflow.sources.purchases import before, clean_purchases, quarantine
from basketflow.sources.tables import read_transactions
from tests.helpers import WORKED, purchases


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_repartitioning_does_not_change_rules(spark):
    rows = purchases(spark, WORKED)
    shuffled = rows.repartition(7, "article_id")
    assert _rows(rules.order_history_decay(rows)) == _rows(rules.order_history_decay(shuffled))
    assert _rows(rules.item_similarity(rows, min_neighbours=1)) == _rows(rules.item_similarity(shuffled, min_neighbours=1))


def test_topk_bounds(spark):
    df = spark.createDataFrame([("u", str(i), float(i % 3)) for i in range(20)],
                               "customer_id string, article_id string, source_score double")
    top = candidates.topk_per_user(df, 5)
    assert top.count() == 5
    assert sorted(r.source_rank for r in top.collect()) == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        candidates.topk_per_user(df, 0)


def _gate_input(spark):
    # Two label customers; rule "keep" is mostly right, "trim" is right only at rank 1, "drop" never.
    rows = []
    for c in ("a", "b"):
        rows += [(c, "p1", "keep", 3.0), (c, "x1", "keep", 2.0)]
        rows += [(c, "p1", "trim", 5.0), (c, "x2", "trim", 4.0), (c, "x3", "trim", 3.0), (c, "x4", "trim", 2.0)]
        rows += [(c, "x5", "drop", 1.0)]
    rows += [("nolabel", "x9", "keep", 1.0)]
    labels = spark.createDataFrame([("a", "p1"), ("b", "p1")], "customer_id string, article_id string")
    return spark.createDataFrame(rows, "customer_id string, article_id string, method string, score double"), labels


def test_gate_keep_trim_drop(spark):
    rows, labels = _gate_input(spark)
    cuts = {r.method: (r.keep, r.cut) for r in candidates.gate_cuts(rows, labels, 0.3).collect()}
    assert cuts["keep"] == (True, None)
    # rate(4) = 2/8, rate(3) = 2/6 > 0.3: the largest cut above the minimum wins.
    assert cuts["trim"][0] and cuts["trim"][1] == 3.0
    assert cuts["drop"] == (False, None)
    kept = candidates.positive_rate_gate(rows, labels, 0.3)
    by = {}
    for r in kept.collect():
        by.setdefault(r.method, []).append(r)
    assert len(by["keep"]) == 5
    assert {(r.customer_id, r.article_id) for r in by["trim"]} == {(c, a) for c in "ab" for a in ("p1", "x2", "x3")}
    assert "drop" not in by
    assert candidates.positive_rate_gate(rows, None).count() == rows.count()


def test_gate_half_rank_cut(spark):
    # Tied scores give average ranks 1.5; the cut may end in .5.
    rows = spark.createDataFrame([("a", "p", "m", 1.0), ("a", "q", "m", 1.0), ("a", "r", "m", 0.5)],
                                 "customer_id string, article_id string, method string, score double")
    labels = spark.createDataFrame([("a", "p")], "customer_id string, article_id string")
    cuts = {r.method: r.cut for r in candidates.gate_cuts(rows, labels, 0.4).collect()}
    assert cuts["m"] == 2.0


def test_history_changes_after_cut_do_not_leak(spark):
    base = purchases(spark, WORKED)
    extra = purchases(spark, WORKED + [(11, "2020-09-16", 1, 99), (12, "2020-09-18", 4, 20)])
    for df in (base, extra):
        df.createOrReplaceTempView("x")
    h1, h2 = before(base, "2020-09-16"), before(extra, "2020-09-16")
    assert _rows(rules.order_history(h1)) == _rows(rules.order_history(h2))
    s1 = features.item_snapshot(base).filter(F.col("week") == 1)
    s2 = features.item_snapshot(extra).filter(F.col("week") == 1)
    assert _rows(s1) == _rows(s2)


def test_dirty_rows_split_between_clean_and_quarantine(spark, data_root):
    path = os.path.join(data_root, "odd", "transactions_train.parquet")
    raw = read_transactions(spark, path)
    total = raw.count()
    clean = clean_purchases(raw)
    assert clean.count() + quarantine(raw).count() == total
    assert clean.filter(F.length("article_id") < 10).count() == 0
    assert clean.filter(F.col("t_dat").isNull()).count() == 0


def test_odd_tables_run_end_to_end(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for name in ("order_history_decay", "item_pair", "popular", "week_sale", "prediction_strings"):
        assert getattr(jobs, name)(spark, folder).count() >= 0
    assert jobs.positive_rate(spark, folder).filter(F.col("positive_rate") > 1).count() == 0


def test_dates_are_strict(spark):
    raw = spark.createDataFrame([(" 2020-09-01", "c", "123", 1.0, 1, "f", 0), ("2020-02-30", "c", "1", 1.0, 1, "f", 1),
                                 ("2020/09/01", "c", "1", 1.0, 1, "f", 2), (None, "c", "1", 1.0, 1, "f", 3)],
                                "t_dat string, customer_id string, article_id string, price double, sales_channel_id int, "
                                "_file string, _row long")
    got = clean_purchases(raw).collect()
    assert len(got) == 1 and got[0].t_dat == dt.date(2020, 9, 1) and got[0].article_id == "0000000123"
