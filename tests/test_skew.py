"""Hot-key splitting gives the plain join's result."""

from pyspark.sql import functions as F

from basketflow.functions.skew import split_self_join


def test_split_self_join_equals_plain_join(spark):
    # One hot customer with 50 rows and a few light ones.
    rows = [("hot", f"a{i}") for i in range(50)] + [("c1", "a1"), ("c1", "a2"), ("c2", "a3")]
    df = spark.createDataFrame(rows, "customer_id string, article_id string")
    left, right = df.withColumnRenamed("article_id", "i"), df.withColumnRenamed("article_id", "j")
    plain = sorted(tuple(r) for r in left.join(right, "customer_id").collect())
    split = sorted(tuple(r) for r in split_self_join(left, right, ["customer_id"], chunk=7).select("customer_id", "i", "j").collect())
    assert plain == split
    assert len(split) == 50 * 50 + 4 + 1
    assert split_self_join(left, right, ["customer_id"], chunk=7).filter(F.col("customer_id") == "hot").count() == 2500
