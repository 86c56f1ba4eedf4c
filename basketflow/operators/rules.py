"""Candidate retrieval rules.

Every rule returns ``(customer_id, article_id, method, score)``; a higher score
is better and ``method`` is the rule label plus ``_<name>``. Rules read the
cleaned purchase history (``sources.purchases.clean_purchases``) and, when they
hand one list to many customers, a DataFrame of target customers.

Scale notes. Rules aggregate before they join: purchase rows are first reduced
to per-day or per-pair counts, so repeated rows and hot articles cost one row
each. Global lists (a dozen articles) reach every target through a scalar
subquery, per-group lists through an equi-join on the group, never through a
cross join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.decay import decay_curve
from basketflow.functions.ranking import top_n
from basketflow.operators.neighbours import strongest_neighbours
from basketflow.sources.purchases import latest_date

RULE_COLUMNS = ["customer_id", "article_id", "method", "score"]


def _label(base: str, name: str) -> str:
    return f"{base}_{name}"


def _rule_output(df: DataFrame, method: str) -> DataFrame:
    return df.select("customer_id", "article_id", F.lit(method).alias("method"),
                     F.col("score").cast("double").alias("score"))


# ---------------------------------------------------------------- fan-out

def fan_out_global(items: DataFrame, targets: DataFrame, method: str) -> DataFrame:
    """Give one short list ``(article_id, score)`` to every target customer.

    The list is folded into one array and read as a scalar subquery: every
    target row gets the same literal-like array, which is exploded in place.
    The list must be short (it is a top-n result).
    """
    packed = items.agg(F.collect_list(F.struct("article_id", "score")).alias("items"))
    out = targets.select("customer_id").withColumn("_it", F.explode(packed.scalar()))
    return out.select("customer_id", F.col("_it.article_id").alias("article_id"),
                      F.lit(method).alias("method"), F.col("_it.score").cast("double").alias("score"))


def fan_out_group(items: DataFrame, targets: DataFrame, group_cols: Sequence[str], method: str) -> DataFrame:
    """Give each target the list of its group: an equi-join on the group key (groups without a list give no rows)."""
    keys = list(group_cols)
    out = targets.select("customer_id", *keys).join(items.select(*keys, "article_id", "score"), keys, "inner")
    return _rule_output(out, method)


# ---------------------------------------------------------------- personal rules

def last_purchases(history: DataFrame, starts: Mapping[int, str]) -> DataFrame:
    """``(week, customer_id, last_t)``: each customer's last purchase date before the start of each week."""
    latest = [F.struct(F.lit(w).cast("int").alias("week"), F.max(F.when(F.col("t_dat") < F.lit(s).cast("date"), F.col("t_dat"))).alias("last_t"))
              for w, s in starts.items()]
    last = history.groupBy("customer_id").agg(F.array(*latest).alias("_weeks"))
    return last.select("customer_id", F.inline("_weeks")).filter(F.col("last_t").isNotNull())


def order_history(history: DataFrame, days: int = 7, n: int | None = None, name: str = "1",
                  order: str = "recency", last: DataFrame | None = None) -> DataFrame:
    """Articles bought fewer than ``days`` before the customer's own last purchase; score ``-(smallest gap)``.

    ``n`` keeps each customer's most recent ``n`` articles (``order="item"``
    keeps the lowest article ids instead). ``last`` (see ``last_purchases``) gives
    the rows of several weeks in one pass over the history, with their ``week``.
    """
    by = [] if last is None else ["week"]
    if last is None:
        last = history.groupBy("customer_id").agg(F.max("t_dat").alias("last_t"))
    gap = F.datediff("last_t", "t_dat")
    recent = history.select("customer_id", "article_id", "t_dat").join(last, "customer_id").filter((gap >= 0) & (gap < days))
    out = recent.groupBy(*by, "customer_id", "article_id").agg((F.lit(0) - F.min(gap)).cast("double").alias("score"))
    if n is not None:
        order_cols = [F.col("score").desc(), F.col("article_id").asc()] if order == "recency" else [F.col("article_id").asc()]
        out = top_n(out, [*by, "customer_id"], order_cols, n)
    return out.select(*by, "customer_id", "article_id", F.lit(_label("OrderHistory", name)).alias("method"), "score")


def decay_values(history: DataFrame, days: int = 7) -> DataFrame:
    """Decay value of one purchase per ``(article_id, t_dat)`` with the day's row count ``n``.

    ``gap = T - t``, ``period = floor(gap / days)``; the trend quotient divides
    the article's rows in period 0 by its rows in the row's period (0 when it
    has none in period 0).
    """
    T = latest_date(history)
    daily = (history.groupBy("article_id", "t_dat").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("gap", F.datediff(T, F.col("t_dat")))
             .withColumn("period", F.floor(F.col("gap") / F.lit(days))))
    per_period = daily.groupBy("article_id", "period").agg(F.sum("n").alias("period_rows"))
    period0 = per_period.filter(F.col("period") == 0).select("article_id", F.col("period_rows").alias("p0_rows"))
    q = (per_period.join(period0, "article_id", "left")
         .withColumn("quotient", F.coalesce(F.col("p0_rows") / F.col("period_rows"), F.lit(0.0)))
         .select("article_id", "period", "quotient"))
    return (daily.join(q, ["article_id", "period"])
            .withColumn("value", decay_curve(F.col("gap")) * F.col("quotient"))
            .select("article_id", "t_dat", "n", "value"))


def order_history_decay(history: DataFrame, days: int = 7, n: int | None = None, name: str = "1",
                        threshold: float = 150.0) -> DataFrame:
    """Sum of the decay values of a customer's rows per article, kept above ``threshold``; top ``n`` per customer."""
    values = decay_values(history, days).select("article_id", "t_dat", "value")
    if threshold >= 0:  # articles that no longer sell have the value 0 and cannot pass
        values = values.filter(F.col("value") > 0)
    scored = (history.select("customer_id", "article_id", "t_dat").join(values, ["article_id", "t_dat"])
              .groupBy("customer_id", "article_id").agg(F.sum("value").alias("score"))
              .filter(F.col("score") > threshold))
    if n is not None:
        scored = top_n(scored, "customer_id", [F.col("score").desc(), F.col("article_id").asc()], n)
    return _rule_output(scored, _label("OrderHistoryDecay", name))


def item_pair(history: DataFrame, n: int | None = None, name: str = "1", seeds: DataFrame | None = None) -> DataFrame:
    """Each article's single most co-bought partner, handed to the customers who bought the article.

    ``seeds`` (customer, article) replaces the customer's own purchases as the
    starting articles, for example the output of another rule.
    """
    partner = strongest_neighbours(history, None, None, 1).select(
        F.col("article_id").alias("i"), F.col("neighbour_id").alias("j"), F.col("weight").alias("co"))
    starts = (seeds if seeds is not None else history).select("customer_id", F.col("article_id").alias("i"))
    out = (starts.join(partner, "i")
           .groupBy("customer_id", F.col("j").alias("article_id")).agg(F.max("co").alias("score")))
    if n is not None:
        out = top_n(out, "customer_id", [F.col("score").desc(), F.col("article_id").asc()], n)
    return _rule_output(out, _label("ItemPairRetrieve", name))


def item_pool(history: DataFrame, days: int = 5, size: int = 1000) -> DataFrame:
    """The ``size`` articles with most rows in ``t > T - days``: ``(article_id, n_rows, pool_rank)``."""
    recent = history.filter(F.col("t_dat") > F.date_sub(latest_date(history), days))
    counts = recent.groupBy("article_id").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("article_id").asc()).limit(size)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("article_id").asc())
    # At most ``size`` rows reach this window.
    return top.withColumn("pool_rank", F.row_number().over(w))


def _sequence_weight(a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What position ``a`` adds to its pair with ``b``; the last position adds nothing."""
    weight = np.where(b > a, 1.0, 0.9) * np.power(0.7, np.abs(b - a) - 1) / np.log(1.0 + length)
    return np.where(a < length - 1, weight, np.nan)


def item_similarity(history: DataFrame, top_k: int = 20, min_neighbours: int = 5,
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Sequence-aware item-to-item weights: ``(article_id, neighbour_id, weight, rank)``.

    In a sequence of length ``L`` every position ``a`` but the last adds to each
    other position ``b`` the weight ``(1 if b > a else 0.9) * 0.7^(|b-a|-1) / ln(1+L)``.
    Articles keep their ``top_k`` neighbours when they have at least
    ``min_neighbours`` distinct ones (a self-pair counts). ``group_cols`` computes
    one similarity per customer group.
    """
    return strongest_neighbours(history, ["t_dat", "_file", "_row"], _sequence_weight, top_k, min_neighbours, group_cols)


def item_cf(history: DataFrame, target_rows: DataFrame, top_k: int = 20, name: str = "1",
            similarity: DataFrame | None = None) -> DataFrame:
    """Every target purchase row emits its article's neighbours with their weight (duplicates stay)."""
    sim = similarity if similarity is not None else item_similarity(history, top_k)
    out = (target_rows.select("customer_id", "article_id").join(sim.select("article_id", "neighbour_id", "weight"), "article_id")
           .select("customer_id", F.col("neighbour_id").alias("article_id"), F.col("weight").alias("score")))
    return _rule_output(out, _label("ItemCF", name))


def group_item_cf(history: DataFrame, target_rows: DataFrame, groups: DataFrame, group_col: str = "age_bin",
                  top_k: int = 20, name: str = "1") -> DataFrame:
    """Item similarity and neighbour recall within each customer group; rows of customers without a group are dropped."""
    g = groups.select("customer_id", group_col).filter(F.col(group_col).isNotNull())
    hist = history.join(g, "customer_id")
    sim = item_similarity(hist, top_k, group_cols=[group_col])
    rows = target_rows.select("customer_id", "article_id").join(g, "customer_id")
    out = (rows.join(sim.select(group_col, "article_id", "neighbour_id", "weight"), [group_col, "article_id"])
           .select("customer_id", F.col("neighbour_id").alias("article_id"), F.col("weight").alias("score")))
    return _rule_output(out, _label("UGItemCF", name))


# ---------------------------------------------------------------- global and group rules

def popular_items(history: DataFrame, n: int = 12, unique: bool = True) -> DataFrame:
    """Top-``n`` articles by distinct buyers (or rows): ``(article_id, score)``."""
    if unique:
        counts = history.select("customer_id", "article_id").distinct().groupBy("article_id").agg(
            F.count(F.lit(1)).alias("score"))
    else:
        counts = history.groupBy("article_id").agg(F.count(F.lit(1)).alias("score"))
    return counts.orderBy(F.col("score").desc(), F.col("article_id").asc()).limit(n)


def popular(history: DataFrame, targets: DataFrame, n: int = 12, unique: bool = True, name: str = "1") -> DataFrame:
    """The global top-``n`` by buyers for every target; the caller picks the time window."""
    return fan_out_global(popular_items(history, n, unique), targets, _label("TimeHistory", name))


def popular_decay(history: DataFrame, targets: DataFrame, days: int = 7, n: int = 12, name: str = "1") -> DataFrame:
    """The global top-``n`` by summed decay value, without a threshold, for every target."""
    values = decay_values(history, days)
    scores = values.groupBy("article_id").agg(F.sum(F.col("value") * F.col("n")).alias("score"))
    items = scores.orderBy(F.col("score").desc(), F.col("article_id").asc()).limit(n)
    return fan_out_global(items, targets, _label("TimeHistoryDecay", name))


def _trend_counts(history: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    T = latest_date(history)
    gap = F.datediff(T, F.col("t_dat"))
    return history.groupBy(*keys, "article_id").agg(
        F.count(F.when(gap <= days - 1, 1)).alias("cur"),
        F.count(F.when((gap >= days) & (gap <= 2 * days - 1), 1)).alias("prev"))


def sale_trend(history: DataFrame, targets: DataFrame, days: int = 7, n: int = 12, t: float = 0.8,
               name: str = "1") -> DataFrame:
    """Articles whose last-``days`` rows grew by more than ``t`` over the period before; ranked by current rows."""
    c = _trend_counts(history, [], days).filter((F.col("cur") > 0) & (F.col("prev") > 0))
    c = c.withColumn("score", (F.col("cur") - F.col("prev")) / F.col("prev")).filter(F.col("score") > t)
    items = c.orderBy(F.col("cur").desc(), F.col("score").desc(), F.col("article_id").asc()).limit(n)
    return fan_out_global(items, targets, _label("SaleTrend", name))


def group_sale_trend(history: DataFrame, targets: DataFrame, groups: DataFrame, group_cols: Sequence[str] = ("age_bin",),
                     days: int = 7, n: int = 12, t: float = 0.8, name: str = "1") -> DataFrame:
    """Per customer group: trend ``(cur - prev) / (prev + 1)`` above ``t``, top-``n`` by current rows."""
    keys = list(group_cols)
    g = groups.select("customer_id", *keys).dropna(subset=keys)
    c = _trend_counts(history.join(g, "customer_id"), keys, days).filter((F.col("cur") > 0) & (F.col("prev") > 0))
    c = c.withColumn("score", (F.col("cur") - F.col("prev")) / (F.col("prev") + 1)).filter(F.col("score") > t)
    items = top_n(c, keys, [F.col("cur").desc(), F.col("score").desc(), F.col("article_id").asc()], n)
    return fan_out_group(items, targets.join(g, "customer_id"), keys, _label("UGSaleTrend", name))


def group_popular(history: DataFrame, targets: DataFrame, groups: DataFrame, group_cols: Sequence[str] = ("age_bin",),
                  n: int = 12, unique: bool = True, scale: bool = False, name: str = "1") -> DataFrame:
    """Per customer group the top-``n`` by distinct buyers (rows if not ``unique``), handed to the group's targets.

    ``scale`` divides every count by the largest count over all groups.
    """
    keys = list(group_cols)
    g = groups.select("customer_id", *keys).dropna(subset=keys)
    h = history.join(g, "customer_id")
    if unique:
        counts = h.select(*keys, "customer_id", "article_id").distinct().groupBy(*keys, "article_id").agg(
            F.count(F.lit(1)).alias("score"))
    else:
        counts = h.groupBy(*keys, "article_id").agg(F.count(F.lit(1)).alias("score"))
    items = top_n(counts, keys, [F.col("score").desc(), F.col("article_id").asc()], n)
    if scale:
        top = counts.agg(F.max("score")).scalar()
        items = items.withColumn("score", F.col("score") / top)
    return fan_out_group(items, targets.join(g, "customer_id"), keys, _label("UGTimeHistory", name))


def out_of_stock(history: DataFrame, since: str = "2020-08-01", prev_month: str = "2020-08", cur_month: str = "2020-09",
                 drop: float = -0.8) -> DataFrame:
    """Articles that look sold out: sold since ``since`` but no sales in ``cur_month`` or a drop below ``drop``.

    Output ``(article_id, aug_rows, sep_rows)``; an article unsold in the earlier
    month but sold in the current one is not flagged.
    """
    month = F.date_format("t_dat", "yyyy-MM")
    recent = history.filter(F.col("t_dat") >= F.lit(since).cast("date"))
    c = recent.groupBy("article_id").agg(
        F.count(F.when(month == prev_month, 1)).alias("aug_rows"),
        F.count(F.when(month == cur_month, 1)).alias("sep_rows"))
    rate = F.try_divide(F.col("sep_rows") - F.col("aug_rows"), F.col("aug_rows").cast("double"))
    return c.filter((F.col("sep_rows") == 0) | ((F.col("aug_rows") > 0) & (rate < drop)))
