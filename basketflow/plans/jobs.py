"""Dataset-level jobs: each takes ``(spark, folder)`` and returns a lazy DataFrame.

The folder holds the six retail tables. The default cut is the validation
week: history is every valid purchase before 2020-09-16 and the labels are
the purchases of 2020-09-16 to 2020-09-22.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import prepare, rules
from basketflow.plans.context import Dataset
from basketflow.session import materialize
from basketflow.sources.purchases import ORDER_COLUMNS, before, trailing_window as _trailing_window


#: What the rules read of a purchase; those on purchase sequences also need the order of the log.
RULE_COLUMNS = ("t_dat", "article_id")
SEQUENCE_COLUMNS = (*RULE_COLUMNS, *ORDER_COLUMNS)
#: What the labelled weeks and their features read.
WEEK_COLUMNS = (*RULE_COLUMNS, "week")


def _rules_dataset(spark: SparkSession, folder: str) -> Dataset:
    return Dataset(spark, folder, numbered=RULE_COLUMNS)


# ---------------------------------------------------------------- rules

def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return rules.order_history(Dataset(spark, folder).history)


def order_history_decay(spark: SparkSession, folder: str) -> DataFrame:
    return rules.order_history_decay(Dataset(spark, folder).history)


def item_pair(spark: SparkSession, folder: str) -> DataFrame:
    return rules.item_pair(Dataset(spark, folder).history)


def item_pool(spark: SparkSession, folder: str) -> DataFrame:
    return rules.item_pool(Dataset(spark, folder).history)


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return rules.item_similarity(Dataset(spark, folder, numbered=SEQUENCE_COLUMNS).history)


def item_cf(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, numbered=SEQUENCE_COLUMNS)
    return d.named(rules.item_cf(d.history, _trailing_window(d.history, 7)))


def group_item_cf(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, numbered=SEQUENCE_COLUMNS)
    return d.named(rules.group_item_cf(d.history, _trailing_window(d.history, 7), d.age_groups))


def popular(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return rules.popular(_trailing_window(d.history, 7), d.targets)


def popular_decay(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return rules.popular_decay(d.history, d.targets)


def sale_trend(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return rules.sale_trend(d.history, d.targets)


def group_popular(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return rules.group_popular(d.history, d.targets, d.age_groups)


def group_sale_trend(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return d.named(rules.group_sale_trend(d.history, d.targets, d.age_groups))


def out_of_stock(spark: SparkSession, folder: str) -> DataFrame:
    return rules.out_of_stock(Dataset(spark, folder).history)


# ---------------------------------------------------------------- preparation

def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return _trailing_window(d.history, 7).select("t_dat", "customer_id", "article_id", "price", "sales_channel_id")


def week_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.week_calendar(Dataset(spark, folder).purchases)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Label lists of the label week; the history before it is stored in a workspace folder."""
    d = Dataset(spark, folder)
    d.history.write.parquet(f"{store.new_workspace(spark, 'split')}/history")
    return prepare.label_lists(d.purchases, d.train_end, d.valid_end)


def age_bins(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).age_groups


def item_gender(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.item_gender(Dataset(spark, folder).tables.articles)


def item_season(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.item_season(Dataset(spark, folder).tables.articles)


def user_gender(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return prepare.user_gender(d.purchases, d.customers, d.tables.articles)


def target_users(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return prepare.target_users(d.tables.sample_submission, d.customers)


def encode_ids(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return prepare.encode_ids(d.purchases, d.customers, d.tables.articles)


def label_encode_articles(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.label_encode_articles(Dataset(spark, folder).tables.articles)


def label_encode_customers(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.label_encode_customers(Dataset(spark, folder).customers)


def purchase_ability(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return prepare.purchase_ability(d.history, d.customers)


# ---------------------------------------------------------------- candidates

from basketflow.operators import blend, candidates, features, metrics

STANDARD_RULES = ("order_history", "order_history_decay", "item_pair", "popular")
STANDARD_METHODS = ["OrderHistory_1", "OrderHistoryDecay_1", "ItemPairRetrieve_1", "TimeHistory_1"]


def standard_rule_rows(d: Dataset) -> list[DataFrame]:
    """The four default rules on the history: repurchase, decayed repurchase, co-purchase partner, weekly popular."""
    h = d.history
    return [rules.order_history(h), rules.order_history_decay(h), rules.item_pair(h),
            rules.popular(_trailing_window(h, 7), d.targets)]


def _decay_and_popular(d: Dataset) -> DataFrame:
    return rules.order_history_decay(d.history).unionByName(rules.popular(_trailing_window(d.history, 7), d.targets))


def quantile_normalize(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return d.named(candidates.quantile_normalize(_decay_and_popular(d)))


def minmax_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return candidates.minmax_normalize(_decay_and_popular(Dataset(spark, folder)))


def exclude_items(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    normalised = candidates.quantile_normalize(_decay_and_popular(d))
    return d.named(candidates.exclude_items(normalised, [rules.out_of_stock(d.history)]))


def positive_rate(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return candidates.positive_rate(candidates._union(standard_rule_rows(d)), d.label_pairs)


def positive_rate_gate(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    rows = materialize(candidates._union(standard_rule_rows(d)))  # the gate reads them several times
    return d.named(candidates.positive_rate_gate(rows, d.label_pairs, 0.01))


def _collected(d: Dataset) -> DataFrame:
    return candidates.collect_rules(standard_rule_rows(d), d.label_pairs, [rules.out_of_stock(d.history)], 0.01)


def collect_rules(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return d.named(_collected(d))


def candidate_lists(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return d.named(candidates.candidate_lists(_collected(d), d.targets, STANDARD_METHODS))


def _merged(d: Dataset, keep: str) -> DataFrame:
    return candidates.merge_candidates([candidates.standardize_candidates(r) for r in standard_rule_rows(d)], keep)


def merge_best_score(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return d.named(_merged(d, "best_score"))


def merge_sum_scores(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return d.named(_merged(d, "sum_scores"))


def topk_per_user(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    best = candidates.topk_per_user(_merged(d, "best_score"), 5)
    return d.named(best.select("customer_id", "article_id", "source_method", "source_score", "source_rank"))


def generate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    h = d.history
    return d.named(candidates.generate_candidates([rules.order_history(h), rules.item_pair(h), rules.popular_decay(h, d.targets)]))


PIVOT_METHODS = ["OrderHistory_1", "ItemCF_1", "TimeHistory_1"]


def _pivoted(d: Dataset) -> DataFrame:
    h = d.history
    rows = (rules.order_history(h).unionByName(rules.item_cf(h, _trailing_window(h, 7)))
            .unionByName(rules.popular(_trailing_window(h, 7), d.targets)))
    return candidates.pivot_rule_scores(rows, PIVOT_METHODS)


def pivot_rule_scores(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, numbered=SEQUENCE_COLUMNS)
    return d.named(_pivoted(d))


def minmax_fusion(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, numbered=SEQUENCE_COLUMNS)
    wide = materialize(_pivoted(d))  # read for the bounds and for the scores
    return d.named(candidates.minmax_fusion(wide, [m.lower() for m in PIVOT_METHODS], 50))


# ---------------------------------------------------------------- metrics

def _labels_and_baseline(d: Dataset):
    return prepare.label_lists(d.purchases, d.train_end, d.valid_end), metrics.recent_purchase_lists(d.history)


def map_at_k(spark: SparkSession, folder: str) -> DataFrame:
    a, p = _labels_and_baseline(Dataset(spark, folder))
    return metrics.map_at_k(a, p, 12)


def recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    a, p = _labels_and_baseline(Dataset(spark, folder))
    return metrics.recall_at_k(a, p, 12)


def hit_rate_at_k(spark: SparkSession, folder: str) -> DataFrame:
    a, p = _labels_and_baseline(Dataset(spark, folder))
    return metrics.hit_rate_at_k(a, p, 10)


def _scored_week1(d: Dataset) -> DataFrame:
    cand = rules.order_history(d.history)
    labelled = features.attach_labels(cand, d.label_rows)
    return labelled.join(cand.select("customer_id", "article_id", "score"), ["customer_id", "article_id"])


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ndcg_at_k(_scored_week1(Dataset(spark, folder)), ["customer_id"], 12)


def auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.auc(_scored_week1(Dataset(spark, folder)))


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return features.attach_labels(rules.order_history(d.history), d.label_rows)


# ---------------------------------------------------------------- features

def week_sale(spark: SparkSession, folder: str) -> DataFrame:
    return features.week_sale(Dataset(spark, folder).purchases)


def period_sale(spark: SparkSession, folder: str) -> DataFrame:
    return features.period_sale(Dataset(spark, folder).purchases, days=14)


def full_sale(spark: SparkSession, folder: str) -> DataFrame:
    return features.full_sale(Dataset(spark, folder).purchases)


def repurchase_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return features.repurchase_ratio(Dataset(spark, folder).purchases)


def popularity(spark: SparkSession, folder: str) -> DataFrame:
    return features.popularity(Dataset(spark, folder).purchases)


def item_age(spark: SparkSession, folder: str) -> DataFrame:
    return features.item_age(Dataset(spark, folder).purchases)


def sale_ratios(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, keep=True)
    return features.sale_ratios(d.purchases, d.articles)


def sale_velocity(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, keep=True)
    return features.sale_velocity(d.purchases, d.articles)


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, keep=True)
    return features.category_sales(d.purchases, d.articles)


def item_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return features.item_snapshot(Dataset(spark, folder).purchases)


def item_week_grid(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return features.item_week_grid(rules.order_history(d.history), d.purchases)


def activity_features(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    pairs = features.attach_labels(rules.order_history(d.history), d.label_rows)
    return features.activity_features(pairs, d.history)


def spend_features(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, numbered=(*WEEK_COLUMNS, "price"))
    pairs = materialize(features.attach_labels(rules.order_history(d.history), d.label_rows))
    log = Dataset(spark, folder).purchases  # a snapshot reads the last weeks only, and more columns
    return d.named(features.spend_features(pairs, d.history, features.item_snapshot(log), 1))


def trailing_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return features.trailing_year_sales(d.purchases, d.articles)


def sanitize_numeric(spark: SparkSession, folder: str) -> DataFrame:
    r = features.week_over_week(features.week_sale(Dataset(spark, folder).purchases))
    return features.sanitize_numeric(r, ["r"])


def impute_below_min(spark: SparkSession, folder: str) -> DataFrame:
    """Fill values fitted on weeks 2..6 of the velocity table, stored, and applied to week 1.

    The stored table names each column that has a fill.
    """
    d = Dataset(spark, folder, keep=True)
    table = materialize(features.sale_velocity(d.purchases, d.articles).filter(F.col("week").between(1, 6)))
    fills = features.fit_fill_values(table.filter(F.col("week").between(2, 6)), features.VELOCITY_COLUMNS)
    path = f"{store.new_workspace(spark, 'fills')}/fill_values"
    fills.write.parquet(path)
    values = {r["column"]: r["fill"] for r in spark.read.parquet(path).collect()}
    return features.apply_fill_values(table.filter(F.col("week") == 1), values)


# ---------------------------------------------------------------- lists

def _decay_and_popular_decay(d: Dataset) -> DataFrame:
    return rules.order_history_decay(d.history).unionByName(rules.popular_decay(d.history, d.targets))


def ranked_lists(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return d.named(blend.ranked_lists(_decay_and_popular_decay(d)))


def prediction_strings(spark: SparkSession, folder: str) -> DataFrame:
    d = _rules_dataset(spark, folder)
    return d.named(blend.prediction_strings(_decay_and_popular_decay(d), 12))


# ---------------------------------------------------------------- stores and ingest

from basketflow.sources import ingest as _ingest, store
from basketflow.streaming import ingest as _stream


def id_map_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the maps, then load them again: the second load reuses the stored table."""
    d = Dataset(spark, folder)
    ws = store.new_workspace(spark, "id-maps")
    store.load_or_build_id_maps(spark, d.customers, d.tables.articles, ws)
    return store.load_or_build_id_maps(spark, d.customers, d.tables.articles, ws)


def embedding_table(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    path = f"{store.new_workspace(spark, 'embeddings')}/vectors"
    store.load_or_build_embeddings(spark, d.tables.article_vectors, d.tables.customer_vectors, path)
    return store.load_or_build_embeddings(spark, d.tables.article_vectors, d.tables.customer_vectors, path)


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log into a clean table by week and read it back."""
    d = Dataset(spark, folder)
    out = store.new_workspace(spark, "ingest")
    src = f"{folder.rstrip('/')}/transactions_train.parquet"
    clean, _ = _ingest.ingest_transactions(spark, src, d.customers, d.tables.articles, out)
    return _ingest.read_ingested(spark, clean)


def transactions_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    ws = store.new_workspace(spark, "stream")
    src = f"{folder.rstrip('/')}/transactions_train*.parquet"
    return _stream.run_to_end(spark, src, d.customers, d.tables.articles, f"{ws}/out", f"{ws}/checkpoint")


def preprocess_dataset(spark: SparkSession, folder: str) -> DataFrame:
    from basketflow.plans.preprocess import preprocess

    d = Dataset(spark, folder)
    tables = preprocess(spark, d.tables.transactions, d.customers, d.tables.articles, store.new_workspace(spark, "datasets"), "retail")
    return tables["inter"]


# ---------------------------------------------------------------- embeddings

from basketflow.operators import embeddings

SEQUENCE_CUTOFF = "2020-08-19"


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.purchase_sequences(Dataset(spark, folder).history_before(SEQUENCE_CUTOFF))


def item2vec(spark: SparkSession, folder: str) -> DataFrame:
    seqs = embeddings.purchase_sequences(Dataset(spark, folder).history_before(SEQUENCE_CUTOFF))
    return embeddings.item2vec(seqs)


def _two_tower(d: Dataset) -> DataFrame:
    from basketflow.functions.ids import pad_article_id

    return (d.tables.article_vectors.filter(F.col("model_name") == "two_tower")
            .select(pad_article_id(F.col("article_id")).alias("article_id"), "vector"))


def item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return embeddings.item_vectors(d.articles, _two_tower(d))


def user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return embeddings.user_vectors(d.customers, d.history_before(SEQUENCE_CUTOFF), _two_tower(d))


def product_vectors(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return embeddings.product_vectors(d.articles, embeddings.item_vectors(d.articles, _two_tower(d)))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.article_tfidf(Dataset(spark, folder).tables.articles)


def text_svd(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.text_svd(Dataset(spark, folder).tables.articles, 256)


def item_buyer_svd(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return embeddings.item_buyer_svd(d.articles, d.history, 128)


def user_product_svd(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return embeddings.user_product_svd(d.customers, d.history, d.articles, 128)


def embedding_similarity(spark: SparkSession, folder: str) -> DataFrame:
    from basketflow.functions.ids import pad_article_id

    d = Dataset(spark, folder)
    items = d.tables.article_vectors.select(pad_article_id(F.col("article_id")).alias("article_id"), "model_name", "vector")
    return embeddings.embedding_similarity(rules.order_history(d.history), d.tables.customer_vectors, items)


# ---------------------------------------------------------------- training tables and models

from basketflow.operators import boosting, ranking, target_codes
from basketflow.plans import training


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled weekly tables; each part's positive rate is stored beside them."""
    ws = store.new_workspace(spark, "train-valid")
    training.train_valid_table(Dataset(spark, folder, keep=True)).write.parquet(f"{ws}/table")
    table = spark.read.parquet(f"{ws}/table")
    ranking.positive_rates(table).write.parquet(f"{ws}/positive_rates")
    return table


def drop_negative_groups(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, numbered=WEEK_COLUMNS)
    t = training.train_valid_table(d)
    return d.named(ranking.drop_negative_groups(t.filter(~F.col("is_valid"))).select(
        "week", "customer_id", "article_id", "label", F.col("group_size").cast("long")))


def _stored_matrix(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, numbered=WEEK_COLUMNS)
    return materialize(d.named(training.feature_matrix(d)))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The model input; the ordered feature list and the categorical subset are stored beside it."""
    m = training.feature_matrix(Dataset(spark, folder, keep=True))
    ws = store.new_workspace(spark, "feature-matrix")
    spark.createDataFrame([(i, f, f in training.CATEGORICAL) for i, f in enumerate(training.FEATURES)],
                          "position int, feature string, categorical boolean").write.parquet(f"{ws}/feature_list")
    return ranking.assemble_features(m, training.FEATURES).select("week", "customer_id", "article_id", "label", "features")


def _scored_validation(m: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    valid = m.filter("is_valid")
    return materialize(valid.select("week", "customer_id", "article_id", "label", model.score(valid).alias("score")))


def gbt_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase probabilities of the validation pairs; the model and its validation AUC are stored."""
    m = _stored_matrix(spark, folder)
    model = boosting.fit(m, training.FEATURES, "classifier", training.CATEGORICAL)
    ws = store.new_workspace(spark, "classifier")
    model.save(spark, f"{ws}/model")
    scored = _scored_validation(m, model)
    metrics.auc(scored).write.parquet(f"{ws}/validation_auc")
    return scored.select("customer_id", "article_id", F.col("score").alias("probability"))


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of week-1 rows by a stored classifier; the order of the table's columns does not matter."""
    m = _stored_matrix(spark, folder)
    ws = store.new_workspace(spark, "scorer")
    boosting.fit(m, training.FEATURES, "classifier", training.CATEGORICAL).save(spark, f"{ws}/model")
    rows = m.filter(F.col("week") == 1).select(*reversed(m.columns))
    scores = rows.select("customer_id", "article_id", boosting.BoostedTrees.load(spark, f"{ws}/model").score(rows).alias("score"))
    scores.write.parquet(f"{ws}/scores")
    return spark.read.parquet(f"{ws}/scores")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    m = _stored_matrix(spark, folder)
    return boosting.fit(m, training.FEATURES, "classifier", training.CATEGORICAL).importance(spark)


def _report_ranker(spark: SparkSession, d: Dataset, model: boosting.BoostedTrees, scored: DataFrame, ws: str) -> None:
    """Stores the model with its NDCG@12 by round, and the MAP@12 of its lists."""
    model.save(spark, f"{ws}/model")
    actual = prepare.label_lists(d.purchases, d.train_end, d.valid_end)
    metrics.map_at_k(actual, blend.ranked_lists(scored, k=12), 12).write.parquet(f"{ws}/validation_map")


def lambda_ranker_small(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled validation pairs with the ranker's scores."""
    d = Dataset(spark, folder)
    m = _stored_matrix(spark, folder)
    model = training.fit_ranker(m)
    scored = _scored_validation(m, model)
    _report_ranker(spark, d, model, scored, store.new_workspace(spark, "ranker"))
    return scored.select("customer_id", "article_id", "label", "score")


def lambda_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Trained on groups with a purchase (weeks 2 to 5), stopped by NDCG@12 of week 1; scores of the week-1 pairs."""
    return lambda_ranker_small(spark, folder).drop("label")


def categorical_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """A deeper ranker that reads garment types and index groups by how often their articles were bought before.

    All 500 rounds are run and the best one is kept. The category codes are stored with the model.
    """
    d = Dataset(spark, folder)
    coded, codes = target_codes.encode(_stored_matrix(spark, folder), training.CATEGORICAL, ["week", "customer_id", "article_id"])
    m = materialize(coded)
    model = training.fit_ranker(m, depth=8, learning_rate=0.1, patience=None)
    scored = _scored_validation(m, model)
    ws = store.new_workspace(spark, "categorical-ranker")
    codes.write.parquet(f"{ws}/category_codes")
    _report_ranker(spark, d, model, scored, ws)
    return scored.select("customer_id", "article_id", "score")


# ---------------------------------------------------------------- factor models

from basketflow.operators import factorization


def _with_history(d: Dataset) -> DataFrame:
    return d.targets.join(d.history.select("customer_id").distinct(), "customer_id", "left_semi")


def als(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, keep=True)
    return factorization.als(d.history, _with_history(d), rules.item_pool(d.history, 5, 1000))


def group_als(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, keep=True)
    return factorization.group_als(d.history, _with_history(d), d.age_groups)


def bpr(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, keep=True)
    return factorization.bpr(d.history, _with_history(d), rules.item_pool(d.history, 5, 1000))


def group_bpr(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder, keep=True)
    return factorization.group_bpr(d.history, _with_history(d), d.age_groups, materialize(rules.item_pool(d.history, 5, 1000)))


# ---------------------------------------------------------------- pipelines

from basketflow.plans import recall as _recall


def recall_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Default recall for the validation week; the candidate table is written as Parquet and read back."""
    d = _rules_dataset(spark, folder)
    cands = d.named(_recall.recall_candidates(d.history, d.targets, d.customers, d.articles, d.purchases))
    path = f"{store.new_workspace(spark, 'recall')}/candidates"
    cands.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- backtests

from basketflow.plans import backtest as _backtest


def build_week_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return _backtest.build_week_dataset(Dataset(spark, folder), 1)


def small_recall_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Week 1 gated by its labels; the test week 0 reuses week 1's cuts. The wide tables are stacked."""
    d = Dataset(spark, folder, keep=True)
    w1, cuts = _backtest.small_recall_week(d, 1)
    path = f"{store.new_workspace(spark, 'small-recall')}/cuts"
    cuts.write.parquet(path)
    w0, _ = _backtest.small_recall_week(d, 0, spark.read.parquet(path))
    return w1.unionByName(w0, allowMissingColumns=True)


def large_recall_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _backtest.large_recall_week(Dataset(spark, folder, keep=True), 1)


def weekly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _backtest.weekly_backtest(spark, Dataset(spark, folder, keep=True))


def end_to_end_submission(spark: SparkSession, folder: str) -> DataFrame:
    return _backtest.end_to_end_submission(spark, Dataset(spark, folder, keep=True))


def neural_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Perceptron on the model features plus frozen customer and article vectors of both external models."""
    from basketflow.functions.ids import pad_article_id
    from basketflow.session import checkpoint_dir

    checkpoint_dir(spark)
    d = Dataset(spark, folder)
    m = training.feature_matrix(d)
    items = d.tables.article_vectors.select(pad_article_id(F.col("article_id")).alias("article_id"), "model_name", "vector")
    table, vec_cols = ranking.with_frozen_vectors(m, d.tables.customer_vectors, items, ["two_tower", "deep_retrieval"])
    feats = training.FEATURES + vec_cols
    model, scaler, fills, hist = ranking.fit_neural_scorer(table, feats)
    ws = store.new_workspace(spark, "neural")
    ranking.save_model(spark, model, f"{ws}/model", feats, training.CATEGORICAL, {"fills": fills, "validation_auc": hist})
    scaler.write().save(f"{ws}/scaler")
    valid = ranking.to_vectors(table.filter(F.col("is_valid")), feats, fills, "raw")
    scored = ranking.probability_of_one(model.transform(scaler.transform(valid)))
    return scored.select("customer_id", "article_id", F.col("score").alias("probability"))
