"""Stored tables: datasets, id maps, weekly stage tables, embeddings and submissions.

Paths are arguments; any Hadoop-compatible file system works. Existence checks
go through the session's Hadoop file system, so the same code runs on local
disk, HDFS or object stores.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.ids import pad_article_id

DATASET_TABLES = ("user", "item", "inter")
SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder counts as written once Spark left its success marker in it."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run below the session's shared checkpoint folder."""
    from basketflow.session import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- datasets

def save_dataset(tables: Mapping[str, DataFrame], root: str, name: str) -> str:
    """Write each table as Parquet under ``root/name/<table>`` (parent folders are created; existing tables are kept)."""
    base = f"{root.rstrip('/')}/{name}"
    for t, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{t}")
    return base


def load_dataset(spark: SparkSession, root: str, name: str, tables: Iterable[str] = DATASET_TABLES) -> dict[str, DataFrame]:
    """Read a saved dataset; a name that was never saved raises ``FileNotFoundError``."""
    base = f"{root.rstrip('/')}/{name}"
    out = {}
    for t in tables:
        path = f"{base}/{t}"
        if not is_complete(spark, path):
            raise FileNotFoundError(f"dataset {name!r} has no table {t!r} under {base}")
        out[t] = spark.read.parquet(path)
    return out


# ---------------------------------------------------------------- id maps

def load_or_build_id_maps(spark: SparkSession, customers: DataFrame, articles: DataFrame, map_dir: str) -> DataFrame:
    """The ``(kind, raw_id, idx)`` maps: built and written when absent, read back unchanged when present.

    A stored map is never rewritten, so an id keeps its index across runs and
    ids added later stay unmapped until a new map folder is built.
    """
    from basketflow.operators.prepare import id_map

    path = f"{map_dir.rstrip('/')}/id_maps"
    if not is_complete(spark, path):
        maps = (id_map(customers, "customer_id").select(F.lit("customer").alias("kind"), "raw_id", "idx")
                .unionByName(id_map(articles, "article_id", pad=True).select(F.lit("article").alias("kind"), "raw_id", "idx")))
        maps.write.mode("errorifexists").partitionBy("kind").parquet(path)
    return spark.read.parquet(path).select("kind", "raw_id", F.col("idx").cast("int"))


def map_of(maps: DataFrame, kind: str) -> DataFrame:
    return maps.filter(F.col("kind") == kind).select("raw_id", "idx")


# ---------------------------------------------------------------- weekly stage tables

def week_path(root: str, week: int) -> str:
    return f"{root.rstrip('/')}/week={week}"


def write_week(df: DataFrame, root: str, week: int) -> None:
    """Write (or rewrite) one week's rows into its own partition folder; other weeks are untouched."""
    df.drop("week").write.mode("overwrite").parquet(week_path(root, week))


def write_weeks(spark: SparkSession, build, root: str, weeks: Iterable[int], resume: bool = True) -> list[int]:
    """Write ``build(week)`` for each week; with ``resume`` a week whose folder is complete is skipped.

    Returns the weeks written in this run.
    """
    written = []
    for w in weeks:
        if resume and is_complete(spark, week_path(root, w)):
            continue
        write_week(build(w), root, w)
        written.append(w)
    return written


def read_weeks(spark: SparkSession, root: str) -> DataFrame:
    """All stored weeks, with ``week`` recovered from the partition folders."""
    return spark.read.option("basePath", root).parquet(root)


# ---------------------------------------------------------------- embeddings

VECTOR_WIDTH = 16


def valid_vectors(vectors: DataFrame, id_col: str, kind: str, width: int = VECTOR_WIDTH, pad: bool = False) -> DataFrame:
    """Distinct rows whose vector has ``width`` finite entries, as ``(kind, model_name, id, vector)``."""
    ident = pad_article_id(F.col(id_col)) if pad else F.col(id_col)
    ok = (F.size("vector") == width) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.filter(ok).select(F.lit(kind).alias("kind"), "model_name", ident.alias("id"), "vector").distinct())


def load_or_build_embeddings(spark: SparkSession, article_vectors: DataFrame, customer_vectors: DataFrame, path: str,
                             width: int = VECTOR_WIDTH) -> DataFrame:
    """Validated vectors stored as ``(id, vector)`` per kind and model; a stored table is returned as stored."""
    if not is_complete(spark, path):
        table = (valid_vectors(article_vectors, "article_id", "article", width, pad=True)
                 .unionByName(valid_vectors(customer_vectors, "customer_id", "customer", width)))
        table.write.mode("errorifexists").partitionBy("kind", "model_name").parquet(path)
    return spark.read.parquet(path).select("kind", "model_name", "id", "vector")


# ---------------------------------------------------------------- submissions

def write_submission(predictions: DataFrame, path: str) -> None:
    """CSV parts with header ``customer_id,prediction``; empty predictions are written as empty strings."""
    (predictions.select("customer_id", "prediction").write.mode("errorifexists").option("header", True)
     .option("emptyValue", "").csv(path))


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("header", True).schema("customer_id string, prediction string").csv(path)
    return df.select("customer_id", F.coalesce("prediction", F.lit("")).alias("prediction"))
