"""Rules and scaling do not shuffle the purchases or the candidates more often than needed."""

from basketflow.operators import candidates, rules
from tests.helpers import WORKED, purchases


def test_scaling_does_not_deal_rows_by_method(spark):
    rows = spark.createDataFrame([("u", str(i), m, float(i)) for i in range(4) for m in ("a", "b")],
                                 "customer_id string, article_id string, method string, score double")
    scaled = candidates.minmax_normalize(rows)
    assert "strategy=broadcast" in scaled._jdf.queryExecution().optimizedPlan().toString()
    assert sorted({r.score for r in scaled.collect()}) == [0.0, 1 / 3, 2 / 3, 1.0]


def test_decayed_repurchase_groups_purchases_once(spark):
    plan = rules.order_history_decay(purchases(spark, WORKED))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [customer_id") == 1
