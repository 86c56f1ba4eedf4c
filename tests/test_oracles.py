"""Each job against its reference SQL, run by DuckDB over the same small tables."""

import pytest

from basketflow.plans import jobs, oracle_check, reference_sql

ORACLE_JOBS = [
    "order_history", "order_history_decay", "item_pair", "item_pool", "popular", "popular_decay", "sale_trend",
    "group_popular", "group_sale_trend", "out_of_stock", "trailing_window", "week_calendar", "temporal_split",
    "age_bins", "item_gender", "item_season", "user_gender", "target_users", "encode_ids", "label_encode_articles",
    "label_encode_customers", "purchase_ability", "quantile_normalize", "minmax_normalize", "exclude_items",
    "positive_rate", "merge_best_score", "merge_sum_scores", "topk_per_user", "map_at_k", "recall_at_k",
    "hit_rate_at_k", "ndcg_at_k", "auc", "attach_labels", "week_sale", "period_sale", "full_sale", "repurchase_ratio",
    "popularity", "item_age", "item_snapshot", "item_week_grid", "activity_features", "spend_features",
    "trailing_year_sales", "sanitize_numeric", "ranked_lists", "prediction_strings", "id_map_roundtrip",
    "embedding_table", "ingest_transactions", "preprocess_dataset", "purchase_sequences", "item_vectors",
    "user_vectors", "product_vectors", "tfidf", "embedding_similarity", "item_similarity", "item_cf",
    "generate_candidates", "pivot_rule_scores", "train_valid_split", "drop_negative_groups",
    "minmax_fusion", "group_item_cf",
]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_job_matches_reference_sql(spark, small_folder, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, small_folder).collect()]
    _, expected = oracle_check.duckdb_rows(small_folder, getattr(reference_sql, name.upper()))
    ok, msg = oracle_check.compare(rows, expected)
    assert ok, msg
