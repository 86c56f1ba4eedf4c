"""Access to the raw retail tables of one dataset folder."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when one is known."""
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.read
    if name in schemas.BY_NAME:
        reader = reader.schema(schemas.BY_NAME[name])
    return reader.parquet(path)


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw purchase log with its file order: ``_file`` and ``_row`` (row index within the file).

    Spark has no row order, so file order is carried explicitly; it breaks ties
    between purchases of one day wherever a sequence is built.
    """
    reader = spark.read.schema(schemas.TRANSACTIONS)
    if fmt == "csv":
        raw = reader.option("header", True).csv(path)
        return raw.select("*", F.col("_metadata.file_name").alias("_file"),
                          F.monotonically_increasing_id().alias("_row"))
    raw = reader.parquet(path)
    return raw.select("*", F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))


@dataclass
class RetailTables:
    """Lazy handles on the six tables of one dataset folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name == "transactions_train":
                self._cache[name] = read_transactions(self.spark, os.path.join(self.folder, f"{name}.parquet"))
            else:
                self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def transactions(self) -> DataFrame:
        return self._get("transactions_train")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def articles(self) -> DataFrame:
        return self._get("articles").withColumn("article_id", F.col("article_id"))

    @property
    def sample_submission(self) -> DataFrame:
        return self._get("sample_submission")

    @property
    def article_vectors(self) -> DataFrame:
        return self._get("article_vectors")

    @property
    def customer_vectors(self) -> DataFrame:
        return self._get("customer_vectors")
