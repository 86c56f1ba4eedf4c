"""Training tables, model fitting, persistence and scoring.

The training table is one row per (week, customer, article) with a label and
numeric features. MLlib models are saved in a folder that holds the fitted model
and a JSON file with the ordered feature list and the categorical subset. Boosted
trees are in ``boosting``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID_COLUMNS = ("week", "customer_id", "article_id", "label", "is_valid")


# ---------------------------------------------------------------- training tables

def train_valid_split(weekly: Sequence[DataFrame], valid_week: int = 1) -> DataFrame:
    """Stack the labelled weekly tables (missing columns null); ``is_valid`` marks the validation week."""
    out = weekly[0]
    for w in weekly[1:]:
        out = out.unionByName(w, allowMissingColumns=True)
    return out.withColumn("is_valid", F.col("week") == valid_week)


def positive_rates(table: DataFrame) -> DataFrame:
    """Mean label of the training and the validation part."""
    return table.groupBy("is_valid").agg(F.avg("label").alias("positive_rate"), F.count(F.lit(1)).alias("rows"))


def drop_negative_groups(train: DataFrame, group_cols: Sequence[str] = ("week", "customer_id")) -> DataFrame:
    """Drop ranking groups without a positive; ``group_size`` counts the rows of each kept group."""
    keys = list(group_cols)
    g = train.groupBy(*keys).agg(F.max("label").alias("_mx"), F.count(F.lit(1)).alias("group_size"))
    return train.join(g.filter(F.col("_mx") > 0).drop("_mx"), keys)


def ranking_groups(table: DataFrame, group_cols: Sequence[str] = ("week", "customer_id")) -> DataFrame:
    return table.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("group_size"))


def category_code(dimension: DataFrame, column: str, code_col: str) -> DataFrame:
    """1 + position of each distinct value in ascending order; the domain comes from the dimension table."""
    from basketflow.functions.ranking import dense_index

    return dense_index(dimension.select(column), column, code_col)


def assemble_features(table: DataFrame, feature_cols: Sequence[str], out: str = "features") -> DataFrame:
    """The feature columns, cast to double, as one array in the given order (nulls kept)."""
    return table.withColumn(out, F.array(*[F.col(c).cast("double") for c in feature_cols]))


def numeric_feature_columns(table: DataFrame, drop: Sequence[str] = ID_COLUMNS) -> list[str]:
    """Numeric columns other than ids, week and label, in table order."""
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint", "boolean"}
    return [c for c, t in table.dtypes if c not in drop and t in numeric]


# ---------------------------------------------------------------- vectors for MLlib

def to_vectors(table: DataFrame, feature_cols: Sequence[str], fills: dict[str, float] | None = None, out: str = "features") -> DataFrame:
    """Dense MLlib vectors of the features in order; nulls replaced by ``fills`` (else 0)."""
    from pyspark.ml.functions import array_to_vector

    fills = fills or {}
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float(fills.get(c, 0.0)))) for c in feature_cols])
    return table.withColumn(out, array_to_vector(arr))


def fit_below_min_fills(train: DataFrame, feature_cols: Sequence[str]) -> dict[str, float]:
    """Null fills fitted on the training rows only: column minimum - 1 (0 for an all-null column)."""
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in feature_cols]).collect()[0]
    return {c: (float(row[c]) - 1.0 if row[c] is not None else 0.0) for c in feature_cols}


# ---------------------------------------------------------------- persistence

META_FILE = "basketflow_model.json"


def save_model(spark: SparkSession, model, path: str, features: Sequence[str], categorical: Sequence[str] = (),
               extra: dict | None = None) -> None:
    """Save the fitted model and, beside it, the ordered feature list and categorical subset."""
    model.write().save(f"{path.rstrip('/')}/model")
    meta = {"features": list(features), "categorical": list(categorical), "kind": type(model).__name__}
    meta.update(extra or {})
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(
        f"{path.rstrip('/')}/meta")


def load_model(spark: SparkSession, path: str):
    """The model and its metadata (``features``, ``categorical``, ``kind``)."""
    meta = json.loads(spark.read.text(f"{path.rstrip('/')}/meta").collect()[0][0])
    kind = meta["kind"]
    from pyspark.ml import classification, regression

    cls = getattr(classification, kind, None) or getattr(regression, kind, None)
    if cls is None:
        from pyspark.ml import PipelineModel as cls
    return cls.load(f"{path.rstrip('/')}/model"), meta


def probability_of_one(predictions: DataFrame, col: str = "probability") -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return predictions.withColumn("score", vector_to_array(F.col(col))[1])


def score_with(model, meta: dict, table: DataFrame) -> DataFrame:
    """Score rows with a saved model using its stored feature order; extra or reordered columns never matter."""
    feats = meta["features"]
    fills = meta.get("fills", {})
    vec = to_vectors(table, feats, fills)
    pred = model.transform(vec)
    if "probability" in pred.columns:
        pred = probability_of_one(pred)
    else:
        pred = pred.withColumn("score", F.col("prediction"))
    return pred.select("customer_id", "article_id", "score")


# ---------------------------------------------------------------- feed-forward scorer

def with_frozen_vectors(table: DataFrame, customer_vectors: DataFrame, article_vectors: DataFrame,
                        models: Sequence[str], dim: int = 16) -> tuple[DataFrame, list[str]]:
    """Add one column per vector component of each model for the customer and the article (zeros when missing)."""
    cols = []
    out = table
    for side, vecs, key in (("c", customer_vectors, "customer_id"), ("a", article_vectors, "article_id")):
        for m in models:
            v = vecs.filter(F.col("model_name") == m).select(key, F.col("vector").alias("_v")).dropDuplicates([key])
            names = [f"{side}_{m}_{i}" for i in range(dim)]
            out = out.join(v, key, "left").select(
                *out.columns, *[F.coalesce(F.col("_v")[i].cast("double"), F.lit(0.0)).alias(n) for i, n in enumerate(names)])
            cols += names
    return out, cols


def fit_neural_scorer(train_valid: DataFrame, feature_cols: Sequence[str], hidden: Sequence[int] = (512, 256),
                      epochs: int = 8, iters_per_epoch: int = 5, seed: int = 42):
    """Standardised features (training statistics only) into a perceptron; the epoch with best validation AUC wins.

    Epochs are warm-started fits: each starts from the previous weights.
    """
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler

    from basketflow.operators import metrics

    fills = fit_below_min_fills(train_valid.filter(~F.col("is_valid")), feature_cols)
    vec = to_vectors(train_valid, feature_cols, fills, "raw").withColumn("label", F.col("label").cast("double"))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec.filter(~F.col("is_valid")))
    data = scaler.transform(vec).checkpoint()
    train, valid = data.filter(~F.col("is_valid")), data.filter(F.col("is_valid"))
    layers = [len(feature_cols), *hidden, 2]
    best, best_model, weights, history = -1.0, None, None, []
    for _ in range(epochs):
        mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=iters_per_epoch, seed=seed, blockSize=128)
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(train)
        weights = model.weights
        scored = probability_of_one(model.transform(valid)).select("score", "label")
        a = metrics.auc(scored).collect()[0]["auc"]
        history.append(a)
        if a is not None and a > best:
            best, best_model = a, model
    return best_model or model, scaler, fills, history
