"""Features must not know the label week, and ranks over many distinct values must be exact."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from basketflow.functions.dates import ANCHOR_DATE
from basketflow.operators import candidates
from basketflow.plans import training
from basketflow.plans.context import Dataset
from tests.helpers import purchases


def test_features_ignore_purchases_from_the_label_week_on(spark, small_folder):
    whole, cut = Dataset(spark, small_folder), Dataset(spark, small_folder)
    cut.purchases = whole.purchases.filter("t_dat < '2020-09-16'")
    table = whole.purchases.filter("week = 1").select("customer_id", "article_id").distinct().withColumn("week", F.lit(1))
    rows = [sorted(training.with_features(d, table).select("customer_id", "article_id", F.round("popularity", 9).alias("popularity")).collect()) for d in (whole, cut)]
    assert rows[0] == rows[1] and len({r["popularity"] for r in rows[0]}) > 1


def test_the_model_input_ignores_purchases_from_the_label_week_on(spark, small_folder):
    whole, cut = Dataset(spark, small_folder, keep=True), Dataset(spark, small_folder)
    cut.purchases = whole.purchases.filter("week > 1")
    table = training.train_valid_table(whole).filter("week = 1")
    columns = ["customer_id", "article_id", *training.FEATURES[:-1], F.round("popularity", 9).alias("popularity")]
    of_all = training.feature_matrix(whole).filter("week = 1").select(*columns)
    assert sorted(map(str, of_all.collect())) == sorted(map(str, training.with_features(cut, table).select(*columns).collect()))


def test_the_test_week_has_popularity(spark, small_folder):
    d = Dataset(spark, small_folder)
    table = d.purchases.filter("week = 1").select("customer_id", "article_id").distinct().withColumn("week", F.lit(0))
    assert training.with_features(d, table).agg(F.countDistinct("popularity")).first()[0] > 1


def test_merging_nothing_gives_an_empty_table(spark):
    merged = candidates.merge_candidates([])
    assert merged.count() == 0 and merged.columns == ["customer_id", "article_id", "source_method", "source_score", "source_methods"]


def test_a_kept_log_equals_the_cleaned_one(spark, small_folder):
    plain, kept = Dataset(spark, small_folder), Dataset(spark, small_folder, keep=True)
    assert kept.purchases.exceptAll(plain.purchases).count() == 0 and kept.purchases.count() == plain.purchases.count()
    plan = kept.history._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(t_dat), LessThan(t_dat" in plan


def test_weeks_labelled_in_one_pass_equal_single_weeks(spark):
    # Customers come back after some days, now and then with an article they know.
    days = ["2020-08-20", "2020-08-28", "2020-09-01", "2020-09-05", "2020-09-09", "2020-09-10", "2020-09-16", "2020-09-20"]
    rows = [(i, days[(i * i + i // 3) % 8], i % 5, 10 + i % 4) for i in range(60)]
    d = SimpleNamespace(purchases=purchases(spark, rows), anchor=ANCHOR_DATE)
    together = training.labelled_weeks(d, [1, 2, 3])
    for week in (1, 2, 3):
        columns = ["customer_id", "article_id", "label"]
        alone = sorted(map(tuple, training.labelled_week(d, week).select(*columns).collect()))
        assert alone and alone == sorted(map(tuple, together.filter(f"week = {week}").select(*columns).collect()))
