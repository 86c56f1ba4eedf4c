"""Learned operators on planted taste clusters: right shape, pool-bounded, finite, better than random."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.functions.dates import week_number
from basketflow.operators import  prepare, rules

N_USERS, N_ITEMS, N_CLUSTERS = 200, 100, 4


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up purchases: 200 customers, 100 articles in four clusters, 90% of buys in the own cluster, eight weeks."""
    rnd = random.Random(7)
    rows, seq = [], 0
    start = dt.date(2020, 7, 29)
    for u in range(N_USERS):
        for _ in range(12):
            c = u % N_CLUSTERS if rnd.random() < 0.9 else rnd.randrange(N_CLUSTERS)
            item = rnd.randrange(N_ITEMS // N_CLUSTERS) * N_CLUSTERS + c
            day = start + dt.timedelta(days=rnd.randrange(56))
            seq += 1
            rows.append((day, f"u{u:03d}", f"{item:010d}", 0.02, 1, "f", seq))
    df = spark.createDataFrame(rows, "t_dat date, customer_id string, article_id string, price double, "
                                     "sales_channel_id int, _file string, _row long")
    return df.withColumn("week", week_number(F.col("t_dat")))


def _split(p):
    return p.filter(F.col("t_dat") < F.lit("2020-09-16").cast("date")), prepare.label_lists(p, "2020-09-16", "2020-09-23")


def _random_lists(spark, users, k=12, seed=3):
    rnd = random.Random(seed)
    return spark.createDataFrame([(u, [f"{i:010d}" for i in rnd.sample(range(N_ITEMS), k)]) for u in users],
                                 "customer_id string, articles array<string>")


def test_item_pool_is_bounded(spark, planted):
    pool = rules.item_pool(planted, days=5, size=10)
    assert pool.count() <= 10
    assert [r.pool_rank for r in pool.orderBy("pool_rank").collect()] == list(range(1, pool.count() + 1))
