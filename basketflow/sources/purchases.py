"""Validation and normalisation of the purchase log.

A purchase row is valid when its date, blanks removed, is a real ``YYYY-MM-DD``
date and both ids are non-empty. Valid rows get a ``DATE``, a 10-digit article
id and their backward week number; invalid rows go to a quarantine with a reason.
Repeated rows stay: each one is a purchased unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.dates import ANCHOR_DATE, lit_date, parse_iso_date, week_number
from basketflow.functions.ids import pad_article_id

PURCHASE_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]
ORDER_COLUMNS = ["_file", "_row"]


def invalid_reason(raw: DataFrame) -> Column:
    """Why a raw row is rejected, or null when it is valid."""
    parsed = parse_iso_date(F.col("t_dat"))
    return (F.when(F.col("t_dat").isNull(), F.lit("missing date"))
            .when(parsed.isNull(), F.lit("malformed date"))
            .when(F.col("customer_id").isNull() | (F.length("customer_id") == 0), F.lit("missing customer"))
            .when(F.col("article_id").isNull() | (F.length(F.trim("article_id")) == 0), F.lit("missing article")))


def clean_purchases(raw: DataFrame, anchor: str = ANCHOR_DATE, keep_order: bool = True) -> DataFrame:
    """Valid purchases: parsed date, padded article id, ``week``; file order kept as ``_file``, ``_row``."""
    cols = [parse_iso_date(F.col("t_dat")).alias("t_dat"),
            F.col("customer_id"),
            pad_article_id(F.col("article_id")).alias("article_id"),
            F.col("price"), F.col("sales_channel_id")]
    if keep_order and "_row" in raw.columns:
        cols += [F.col(c) for c in ORDER_COLUMNS]
    out = raw.filter(invalid_reason(raw).isNull()).select(*cols)
    return out.withColumn("week", week_number(F.col("t_dat"), anchor))


def quarantine(raw: DataFrame) -> DataFrame:
    """The rejected raw rows, unchanged, with their reason."""
    return raw.withColumn("reason", invalid_reason(raw)).filter(F.col("reason").isNotNull())


def before(purchases: DataFrame, end: str) -> DataFrame:
    """Purchases dated strictly before ``end`` (a literal, so the filter reaches the scan)."""
    return purchases.filter(F.col("t_dat") < lit_date(end))


def between(purchases: DataFrame, start: str, end: str) -> DataFrame:
    """Purchases in the half-open range ``[start, end)``."""
    return purchases.filter((F.col("t_dat") >= lit_date(start)) & (F.col("t_dat") < lit_date(end)))


def latest_date(purchases: DataFrame) -> Column:
    """The latest purchase date, as a scalar subquery evaluated once per query."""
    return purchases.agg(F.max("t_dat")).scalar()


def trailing_window(purchases: DataFrame, days: int) -> DataFrame:
    """Rows with ``t_dat > T - days``, ``T`` the latest date of ``purchases``."""
    return purchases.filter(F.col("t_dat") > F.date_sub(latest_date(purchases), days))


def with_known_flags(purchases: DataFrame, customers: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``known_customer`` and ``known_article``: whether each id exists in its master table."""
    kc = customers.select("customer_id").distinct().withColumn("known_customer", F.lit(True))
    ka = articles.select(pad_article_id(F.col("article_id")).alias("article_id")).distinct() \
        .withColumn("known_article", F.lit(True))
    return (purchases.join(kc, "customer_id", "left").join(ka, "article_id", "left")
            .withColumn("known_customer", F.coalesce("known_customer", F.lit(False)))
            .withColumn("known_article", F.coalesce("known_article", F.lit(False))))
