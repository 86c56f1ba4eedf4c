"""Shared inputs of the dataset-level jobs: cleaned purchases, history cut, targets and groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.dates import ANCHOR_DATE, TRAIN_END, VALID_END
from basketflow.functions.ids import id_of_key, pad_article_id, short_key
from basketflow.operators import prepare
from basketflow.session import materialize
from basketflow.sources.purchases import before, between, clean_purchases
from basketflow.sources.tables import RetailTables


class Dataset:
    """One dataset folder with the cuts used by the weekly jobs.

    With ``keep`` the log is cleaned once and stored in its own order, mostly that of
    the dates, so that date cuts skip what was bought on other days. Jobs that scan the
    log several times ask for it.

    With ``numbered``, the purchase columns that a job needs, these are stored once per
    customer, and ``customer_id`` is a number in all tables below. Ids are long texts,
    which would be most of what the job shuffles. ``named`` gives the ids back.

    ``train_end`` is the start of the label week (history is strictly before
    it) and ``valid_end`` its exclusive end.
    """

    def __init__(self, spark: SparkSession, folder: str, anchor: str = ANCHOR_DATE,
                 train_end: str = TRAIN_END, valid_end: str = VALID_END, keep: bool = False,
                 numbered: Sequence[str] = ()):
        self.keep = keep
        self.numbered = list(numbered)
        self.spark = spark
        self.folder = folder
        self.tables = RetailTables(spark, folder)
        self.anchor = anchor
        self.train_end = train_end
        self.valid_end = valid_end

    @cached_property
    def _by_customer(self) -> DataFrame:
        """``(customer_id, bought, number)`` for everyone in the log or the customer table."""
        key = short_key("customer_id").alias("key")
        clean = clean_purchases(self.tables.transactions, self.anchor).select(key, F.struct(*self.numbered).alias("row"))
        known = self.tables.customers.select(key, F.lit(None).cast(clean.schema["row"].dataType).alias("row"))
        bought = clean.unionByName(known).groupBy("key").agg(F.collect_list("row").alias("bought"))  # leaves nulls out
        return materialize(bought.select(id_of_key("key").alias("customer_id"), "bought", F.monotonically_increasing_id().alias("number")))

    def _with_numbers(self, table: DataFrame) -> DataFrame:
        if not self.numbered:
            return table
        numbers = self._by_customer.select("customer_id", "number")
        return table.join(numbers, "customer_id").withColumn("customer_id", F.col("number")).select(*table.columns)

    def named(self, table: DataFrame) -> DataFrame:
        """``table`` with the customers' ids in place of their numbers."""
        ids = self._by_customer.select(F.col("number").alias("customer_id"), F.col("customer_id").alias("_id"))
        return table.join(ids, "customer_id").withColumn("customer_id", F.col("_id")).select(*table.columns)

    @cached_property
    def purchases(self) -> DataFrame:
        if self.numbered:
            return self._by_customer.select(F.col("number").alias("customer_id"), F.inline("bought"))
        clean = clean_purchases(self.tables.transactions, self.anchor)
        return materialize(clean) if self.keep else clean

    @cached_property
    def history(self) -> DataFrame:
        return before(self.purchases, self.train_end)

    @cached_property
    def label_rows(self) -> DataFrame:
        return between(self.purchases, self.train_end, self.valid_end)

    @cached_property
    def label_pairs(self) -> DataFrame:
        return self.label_rows.select("customer_id", "article_id").distinct()

    @cached_property
    def customers(self) -> DataFrame:
        return self._with_numbers(self.tables.customers)

    @cached_property
    def articles(self) -> DataFrame:
        return self.tables.articles.withColumn("article_id", pad_article_id(F.col("article_id")))

    @cached_property
    def targets(self) -> DataFrame:
        found = self._with_numbers(prepare.targets_of(self.tables.sample_submission, self.tables.customers))
        return materialize(found) if self.numbered else found

    @cached_property
    def age_groups(self) -> DataFrame:
        return prepare.age_bins(self.customers)

    def history_before(self, end: str) -> DataFrame:
        return before(self.purchases, end)
