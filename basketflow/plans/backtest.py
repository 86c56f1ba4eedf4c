"""Weekly backtests: recall per label week, week datasets, and model evaluation by MAP@12."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import blend, boosting, candidates, factorization, features, metrics, prepare, ranking, rules
from basketflow.plans import recall, training
from basketflow.plans.context import Dataset
from basketflow.session import materialize
from basketflow.sources import store
from basketflow.sources.purchases import trailing_window


def _week_targets(d: Dataset, week: int) -> DataFrame:
    return d.targets if week == 0 else training.week_rows(d, week).select("customer_id").distinct()


def small_recall_week(d: Dataset, week: int, cuts: DataFrame | None = None, min_pos_rate: float = 0.006):
    """Sixteen rules plus the out-of-stock filter, gated (or cut by ``cuts``), pivoted to one column per rule."""
    hist = training.week_history(d, week)
    targets = _week_targets(d, week)
    rule_rows = recall.small_recall_rules(hist, targets, d.age_groups)
    labels = training.week_rows(d, week).select("customer_id", "article_id").distinct() if week > 0 else None
    norm = candidates._union(rule_rows)
    # Written once to the shared checkpoint folder: the gate reads the normalised rows in several branches.
    norm = candidates.exclude_items(candidates.normalize(norm), [rules.out_of_stock(hist)]).checkpoint()
    week_cuts = cuts if cuts is not None else (candidates.gate_cuts(norm, labels, min_pos_rate) if labels is not None else None)
    kept = candidates.apply_cuts(norm, week_cuts, labels) if week_cuts is not None else norm
    methods = list(recall.SMALL_RECALL_METHODS)
    wide = candidates.pivot_rule_scores(kept, methods).withColumn("week", F.lit(week).cast("int"))
    return wide, week_cuts


# Method labels of the large recall, in rule order.
LARGE_RECALL_METHODS = [
    "ALS_1", "BPR_1", "OrderHistory_1", "OrderHistory_2", "OrderHistoryDecay_1", "OrderHistoryDecay_2", "ItemCF_1", "ItemCF_2", "UGItemCF_1",
    "TimeHistory_1", "TimeHistory_2", "TimeHistory_3", "TimeHistory_4", "UGTimeHistory_1", "UGTimeHistory_2", "UGTimeHistory_3", "TimeHistoryDecay_1",
]


def large_recall_rules(d: Dataset, week: int) -> list[DataFrame]:
    """Seventeen rules, factor models among them, on the purchases before the week."""
    hist = materialize(training.week_history(d, week))
    targets = materialize(_week_targets(d, week))
    w = {days: trailing_window(hist, days) for days in (3, 7, 14, 60, 80)}
    buyers = targets.join(hist.select("customer_id").distinct(), "customer_id", "left_semi")
    pool = materialize(rules.item_pool(hist, 5, 1000))
    sim = materialize(rules.item_similarity(w[80], 20))
    groups = d.age_groups
    return [
        factorization.als(w[60], buyers, pool), factorization.bpr(w[80], buyers, pool),
        rules.order_history(hist, 7, name="1"), rules.order_history(hist, 14, name="2"),
        rules.order_history_decay(hist, 7, n=50, name="1"), rules.order_history_decay(w[60], 14, n=50, name="2"),
        rules.item_cf(w[80], w[7], 20, name="1", similarity=sim), rules.item_cf(w[80], w[3], 20, name="2", similarity=sim),
        rules.group_item_cf(w[80], w[7], groups, "age_bin", 20, name="1"),
        rules.popular(w[7], targets, 12, name="1"), rules.popular(w[3], targets, 12, name="2"),
        rules.popular(w[14], targets, 30, unique=False, name="3"), rules.popular(w[60], targets, 30, name="4"),
        rules.group_popular(w[7], targets, groups, ["age_bin"], 12, name="1"),
        rules.group_popular(w[14], targets, groups, ["age_bin"], 30, name="2"),
        rules.group_popular(w[60], targets, groups, ["age_bin"], 30, unique=False, name="3"),
        rules.popular_decay(w[60], targets, 7, 12, name="1"),
    ]


def large_recall_week(d: Dataset, week: int, max_rank: float = 50.0) -> DataFrame:
    """All rules without a gate: pivoted, min-max fused, cut at an average rank of ``max_rank``."""
    rows = candidates._union(large_recall_rules(d, week)).join(_week_targets(d, week), "customer_id", "left_semi")
    wide = materialize(candidates.pivot_rule_scores(rows, LARGE_RECALL_METHODS))
    fused = candidates.minmax_fusion(wide, [m.lower() for m in LARGE_RECALL_METHODS], max_rank)
    return fused.withColumn("week", F.lit(week).cast("int"))


def build_week_dataset(d: Dataset, week: int, candidate_rule=None, fills: dict | None = None) -> DataFrame:
    """Candidates with labels, the article snapshot of week ``w + 1``, customer and article attributes, filled nulls."""
    labelled = training.labelled_week(d, week, candidate_rule)
    snap = features.item_snapshot(d.purchases.filter(F.col("week") > week), [week]).drop("week")
    cust = (prepare.label_encode_customers(d.customers)
            .join(d.customers.select("customer_id", F.coalesce("age", F.lit(0)).alias("age")), "customer_id")
            .join(prepare.age_bins(d.customers), "customer_id")
            .join(prepare.user_gender(training.week_history(d, week), d.customers, d.articles), "customer_id"))
    arts = (prepare.label_encode_articles(d.articles).join(prepare.item_gender(d.articles), "article_id")
            .join(prepare.item_season(d.articles), "article_id"))
    cust = cust.select("customer_id", *[F.col(c).alias(f"c_{c}") for c in cust.columns if c != "customer_id"])
    arts = arts.select("article_id", *[F.col(c).alias(f"a_{c}") for c in arts.columns if c != "article_id"])
    table = labelled.join(snap, "article_id", "left").join(cust, "customer_id", "left").join(arts, "article_id", "left")
    cols = ranking.numeric_feature_columns(table)
    fills = fills if fills is not None else {c: 0.0 for c in cols}
    return features.apply_fill_values(table, {c: v for c, v in fills.items() if c in cols})


def _fit_models(spark: SparkSession, labelled: DataFrame, path: str) -> dict[str, boosting.BoostedTrees]:
    """A ranker and a classifier with their full budget of rounds, stored."""
    models = {"ranker": training.fit_ranker(labelled), "classifier": boosting.fit(labelled, training.FEATURES, "classifier", training.CATEGORICAL)}
    for name, model in models.items():
        model.save(spark, f"{path}/{name}")
    return models


def _store_scores(models: dict[str, boosting.BoostedTrees], rows: DataFrame, path: str) -> dict[str, DataFrame]:
    for name, model in models.items():
        rows.select("customer_id", "article_id", model.score(rows).alias("score")).write.parquet(f"{path}/{name}")
    return {name: rows.sparkSession.read.parquet(f"{path}/{name}") for name in models}


def weekly_backtest(spark: SparkSession, d: Dataset) -> DataFrame:
    """Train a classifier and a ranker on weeks 2..5, stop on week 1, and report MAP@12 of each on week 1."""
    ws = store.new_workspace(spark, "backtest")
    # Weekly candidate, label and feature tables, stored by week.
    store.write_weeks(spark, lambda w: training.with_features(d, training.labelled_week(d, w)), f"{ws}/features",
                      training.TRAIN_WEEKS)
    table = store.read_weeks(spark, f"{ws}/features").withColumn("is_valid", F.col("week") == 1)
    scores = _store_scores(_fit_models(spark, table, f"{ws}/models"), table.filter("is_valid"), f"{ws}/scores")
    actual = prepare.label_lists(d.purchases, training.week_start_str(1, d.anchor), training.week_end_str(1, d.anchor))
    return candidates._union([
        metrics.map_at_k(actual, blend.ranked_lists(rows, k=12), 12).select(F.lit(name).alias("model"), F.col("map").alias("map_at_12"))
        for name, rows in scores.items()
    ])


def end_to_end_submission(spark: SparkSession, d: Dataset, weights: dict | None = None) -> DataFrame:
    """Raw tables to submission: encoded dataset, weekly recall, features, two models, blend, top 12, CSV."""
    from basketflow.plans.preprocess import preprocess

    weights = weights or {"ranker": 1.0, "classifier": 1.0}
    ws = store.new_workspace(spark, "end-to-end")
    preprocess(spark, d.tables.transactions, d.customers, d.tables.articles, f"{ws}/datasets", "retail", f"{ws}/maps")

    def week_candidates(w: int) -> DataFrame:
        hist = training.week_history(d, w) if w > 0 else d.purchases
        targets = d.targets if w == 0 else training.week_rows(d, w).select("customer_id").distinct()
        cands = recall.recall_candidates(hist, targets, d.customers, d.articles, hist)
        labelled = features.attach_labels(cands, training.week_rows(d, w) if w > 0 else None)
        if w == 0:
            labelled = labelled.withColumn("label", F.lit(None).cast("int"))
        return training.with_features(d, labelled.withColumn("week", F.lit(w).cast("int")))

    store.write_weeks(spark, week_candidates, f"{ws}/features", [0, 1, 2, 3, 4, 5])
    table = store.read_weeks(spark, f"{ws}/features")
    models = _fit_models(spark, table.filter(F.col("week") > 0).withColumn("is_valid", F.col("week") == 1), f"{ws}/models")
    scores = _store_scores(models, table.filter(F.col("week") == 0), f"{ws}/scores")
    blended = blend.weighted_blend(scores, weights)
    sub = blend.submission(blend.prediction_strings(blended, 12), d.tables.sample_submission)
    store.write_submission(sub, f"{ws}/submission")
    return store.read_submission(spark, f"{ws}/submission")
