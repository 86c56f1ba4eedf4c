"""Weekly training tables and the model jobs built on them.

For label week ``w`` the candidates and features use only purchases before
``start(w)``; the labels are the purchases of week ``w``. Week 1 validates,
weeks 2..5 train.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.dates import week_end_str, week_start_str
from basketflow.operators import boosting, features, prepare, ranking, rules
from basketflow.plans.context import Dataset
from basketflow.sources.purchases import before, between

FEATURES = ["age", "age_bin", "type_code", "index_group_code", "popularity"]
CATEGORICAL = ["type_code", "index_group_code"]
TRAIN_WEEKS = (1, 2, 3, 4, 5)


def week_history(d: Dataset, week: int) -> DataFrame:
    return before(d.purchases, week_start_str(week, d.anchor))


def week_rows(d: Dataset, week: int) -> DataFrame:
    return between(d.purchases, week_start_str(week, d.anchor), week_end_str(week, d.anchor))


def labelled_week(d: Dataset, week: int, candidate_rule=None) -> DataFrame:
    """Candidates of the week (repurchase rule on the history before it), labelled by the week's purchases."""
    rule = candidate_rule or (lambda h: rules.order_history(h))
    cand = rule(week_history(d, week))
    labelled = features.attach_labels(cand, week_rows(d, week) if week > 0 else None)
    return labelled.withColumn("week", F.lit(week).cast("int"))


def labelled_weeks(d: Dataset, weeks: Sequence[int]) -> DataFrame:
    """The tables of ``labelled_week`` for several past weeks, from one pass over the purchases."""
    bought = d.purchases.filter(F.col("week").isin(*weeks))
    last = rules.last_purchases(d.purchases, {w: week_start_str(w, d.anchor) for w in weeks})
    buyers = bought.select("week", "customer_id").distinct()
    cand = rules.order_history(d.purchases, last=last.join(buyers, ["week", "customer_id"], "left_semi"))
    return features.attach_labels(cand, bought, ["week"])


def train_valid_table(d: Dataset, weeks: Sequence[int] = TRAIN_WEEKS, candidate_rule=None) -> DataFrame:
    weekly = [labelled_weeks(d, weeks)] if candidate_rule is None else [labelled_week(d, w, candidate_rule) for w in weeks]
    t = ranking.train_valid_split(weekly, 1)
    return t.select("week", "customer_id", "article_id", "label", "is_valid")


def with_features(d: Dataset, table: DataFrame) -> DataFrame:
    """Add age, age bin, garment-type and index-group codes, and the article's popularity.

    The popularity is that of the week before the row's own, so it only knows
    purchases before the label week starts.
    """
    cust = d.customers.select("customer_id", F.col("age").cast("double").alias("age"),
                              prepare.age_bin_expr(F.col("age")).cast("double").alias("age_bin"))
    arts = d.articles.select("article_id", "product_type_no", "index_group_no")
    tcode = ranking.category_code(d.articles, "product_type_no", "type_code")
    gcode = ranking.category_code(d.articles, "index_group_no", "index_group_code")
    items = arts.join(tcode, "product_type_no", "left").join(gcode, "index_group_no", "left") \
        .select("article_id", "type_code", "index_group_code")
    # Every article has a row: a grid of recent sales would tell which ones sell in the label week.
    weeks = F.explode(F.sequence(F.lit(1), F.lit(features.FEATURE_WEEKS))).alias("week")
    grid = d.purchases.select("article_id").distinct().select("article_id", weeks)
    pop = features.popularity(d.purchases, grid=grid).withColumn("week", (F.col("week") - 1).cast("int"))
    out = (table.join(cust, "customer_id", "left").join(items, "article_id", "left")
           .join(pop, ["article_id", "week"], "left")
           .withColumn("popularity", F.coalesce("popularity", F.lit(0.0))))
    return out.select(*table.columns, *[F.col(c).cast("double").alias(c) for c in FEATURES])


def feature_matrix(d: Dataset) -> DataFrame:
    """The model input: the labelled weeks with their features."""
    return with_features(d, train_valid_table(d))


def fit_ranker(table: DataFrame, **options) -> boosting.BoostedTrees:
    """A ranker trained on the groups with a purchase, validated on all groups of the validation week."""
    train = ranking.drop_negative_groups(table.filter(~F.col("is_valid"))).drop("group_size")
    return boosting.fit(train.unionByName(table.filter("is_valid")), FEATURES, "ranker", CATEGORICAL, **options)
