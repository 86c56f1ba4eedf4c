"""Plan shape: no row-at-a-time Python UDFs, no cross or nested-loop joins, pruned scans."""

import pytest

from basketflow.plans import jobs

JOBS = ["order_history_decay", "item_pair", "popular", "group_popular", "item_similarity", "quantile_normalize",
        "positive_rate_gate", "generate_candidates", "week_sale", "period_sale", "sale_velocity", "auc", "prediction_strings",
        "embedding_similarity", "user_vectors"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_join_or_row_udf(spark, small_folder, name):
    plan = getattr(jobs, name)(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, small_folder):
    plan = jobs.order_history_decay(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "price" not in plan.split("ReadSchema:")[1].split("\n")[0]
