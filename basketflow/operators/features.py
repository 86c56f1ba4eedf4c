"""Point-in-time features and labels.

Article features are tables keyed ``(article_id, week)``. Purchase rows are
first reduced to weekly or daily counts per key, so every feature costs one
pass over the log plus joins of small aggregates. Week ``w`` values use
purchases of week ``w`` and older; a label week ``w`` reads the features of
week ``w + 1`` (see ``item_snapshot``), so no label-week purchase leaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_labels(candidates: DataFrame, week_rows: DataFrame | None, by: Sequence[str] = ()) -> DataFrame:
    """Label 1 when the candidate pair was bought in the week, else 0; only customers who bought that week stay.

    ``week_rows`` None is the test week: no label and no customer dropped. With
    ``by`` ("week") both tables hold several weeks, each labelled by its own purchases.
    """
    customer, pair = [*by, "customer_id"], [*by, "customer_id", "article_id"]
    pairs = candidates.select(*pair).distinct()
    if week_rows is None:
        return pairs
    buyers = week_rows.select(*customer).distinct()
    bought = week_rows.select(*pair).distinct().withColumn("_b", F.lit(1))
    return (pairs.join(buyers, customer, "left_semi").join(bought, pair, "left")
            .select(*pair, F.coalesce("_b", F.lit(0)).cast("int").alias("label")))


from pyspark.sql import Window

from basketflow.functions.dates import ANCHOR_DATE, week_end
from basketflow.functions.stats import finite, ieee_divide

FEATURE_WEEKS = 6
EPS = 1e-6


def _weeks_between(lo, hi):
    """Array of week numbers ``lo..hi`` (empty when ``lo > hi``)."""
    return F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int"))).otherwise(F.array().cast("array<int>"))


def feature_grid(purchases: DataFrame, key: str = "article_id", weeks: int = FEATURE_WEEKS,
                 active_weeks: tuple[int, int] = (1, 9)) -> DataFrame:
    """Every key with a purchase in ``active_weeks`` times the feature weeks ``1..weeks``."""
    lo, hi = active_weeks
    keys = purchases.filter((F.col("week") >= lo) & (F.col("week") <= hi)).select(key).distinct()
    return keys.select(key, F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))


def with_product(purchases: DataFrame, articles: DataFrame, column: str = "product_code") -> DataFrame:
    """Purchases of known articles with the article's ``column`` (product code or garment type)."""
    return purchases.join(articles.select("article_id", column), "article_id")


def _weekly_counts(purchases: DataFrame, key: str) -> DataFrame:
    return purchases.groupBy(key, "week").agg(F.count(F.lit(1)).alias("n"))


def week_sale(purchases: DataFrame, key: str = "article_id", weeks: int = FEATURE_WEEKS,
              grid: DataFrame | None = None) -> DataFrame:
    """``sale`` (rows in week w), ``lw_sale`` (week w+1) and their first-purchase-credited unique counts.

    ``sale_uni``: over purchases of weeks <= weeks+2 each (customer, key) counts
    once, in the week of its earliest purchase; ``lw_sale_uni`` the same over
    weeks <= weeks+3, read at week w+1.
    """
    grid = grid if grid is not None else feature_grid(purchases, key, weeks)
    wk = _weekly_counts(purchases.filter(F.col("week") <= weeks + 1), key)

    def credits(limit: int) -> DataFrame:
        first = (purchases.filter(F.col("week") <= limit).groupBy("customer_id", key)
                 .agg(F.max("week").alias("week")))
        return first.groupBy(key, "week").agg(F.count(F.lit(1)).alias("u"))

    u8, u9 = credits(weeks + 2), credits(weeks + 3)
    out = (grid.join(wk.withColumnRenamed("n", "sale"), [key, "week"], "left")
           .join(wk.select(key, (F.col("week") - 1).alias("week"), F.col("n").alias("lw_sale")), [key, "week"], "left")
           .join(u8.withColumnRenamed("u", "sale_uni"), [key, "week"], "left")
           .join(u9.select(key, (F.col("week") - 1).alias("week"), F.col("u").alias("lw_sale_uni")), [key, "week"], "left"))
    return out.select(key, F.col("week").cast("int"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sale", "lw_sale", "sale_uni", "lw_sale_uni")])


def period_sale(purchases: DataFrame, key: str = "article_id", days: int = 14, weeks: int = FEATURE_WEEKS,
                grid: DataFrame | None = None, anchor: str = ANCHOR_DATE) -> DataFrame:
    """Rows in ``[end(w) - (days + 1), end(w))``, the average rank (truncated) among keys sold then, and the share.

    Daily counts are spread to the weeks whose window holds the day by an
    arithmetic week range, so no range join is needed.
    """
    grid = grid if grid is not None else feature_grid(purchases, key, weeks)
    g = F.datediff(F.lit(anchor).cast("date"), F.col("t_dat"))
    daily = purchases.groupBy(key, "t_dat").agg(F.count(F.lit(1)).alias("n")).withColumn("_g", g)
    lo = F.greatest(F.lit(1), F.ceil((F.col("_g") - days) / F.lit(7.0)))
    hi = F.least(F.lit(weeks), F.floor(F.col("_g") / F.lit(7.0)))
    spread = daily.select(key, "n", F.explode(_weeks_between(lo, hi)).alias("week"))
    sales = spread.groupBy(key, "week").agg(F.sum("n").alias("sale"))
    totals = sales.groupBy("week").agg(F.sum("sale").alias("_total"))
    # One window partition per feature week over the keys sold that week.
    ranked = sales.withColumn("rank", F.floor(
        F.rank().over(Window.partitionBy("week").orderBy(F.col("sale").desc()))
        + (F.count(F.lit(1)).over(Window.partitionBy("week", "sale")) - 1) / F.lit(2.0)).cast("int"))
    out = grid.join(ranked, [key, "week"], "left").join(totals, "week", "left")
    return out.select(key, F.col("week").cast("int"), F.coalesce("sale", F.lit(0)).cast("long").alias("sale"),
                      F.when(F.col("sale") > 0, F.col("rank")).cast("int").alias("rank"),
                      F.try_divide(F.coalesce("sale", F.lit(0)).cast("double"), F.col("_total").cast("double")).alias("share"))


def full_sale(purchases: DataFrame, key: str = "article_id", weeks: int = FEATURE_WEEKS,
              grid: DataFrame | None = None) -> DataFrame:
    """Rows of week w and older (``full_sale``) and distinct (customer, week) pairs of them (``full_sale_uni``)."""
    grid = grid if grid is not None else feature_grid(purchases, key, weeks)
    wk = purchases.groupBy(key, "week").agg(F.count(F.lit(1)).alias("n"),
                                            F.countDistinct("customer_id").alias("nu"))
    spread = wk.select(key, "n", "nu", F.explode(_weeks_between(F.lit(1), F.least(F.col("week"), F.lit(weeks)))).alias("w"))
    cum = spread.groupBy(key, F.col("w").alias("week")).agg(F.sum("n").alias("full_sale"), F.sum("nu").alias("full_sale_uni"))
    out = grid.join(cum, [key, "week"], "left")
    return out.select(key, F.col("week").cast("int"), F.coalesce("full_sale", F.lit(0)).cast("long").alias("full_sale"),
                      F.coalesce("full_sale_uni", F.lit(0)).cast("long").alias("full_sale_uni"))


def repurchase_ratio(purchases: DataFrame, weeks: int = FEATURE_WEEKS, grid: DataFrame | None = None) -> DataFrame:
    """Over weeks >= w: customers with more than one row of the article / (buyers + 1e-6); 0 without buyers.

    Per (customer, article) only its two oldest purchase weeks matter; they come
    from the weekly counts, whose number per pair is bounded by the weeks.
    """
    grid = grid if grid is not None else feature_grid(purchases, "article_id", weeks)
    per = purchases.groupBy("customer_id", "article_id", "week").agg(F.count(F.lit(1)).alias("n"))
    two = per.groupBy("customer_id", "article_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("week", "n")), asc=False), 1, 2).alias("_top"))
    first = F.get(F.col("_top"), 0)["week"]
    second = F.when(F.get(F.col("_top"), 0)["n"] >= 2, first).otherwise(F.get(F.col("_top"), 1)["week"])
    pairs = two.select("article_id", first.alias("_m1"), second.alias("_m2"))
    spread = pairs.select("article_id", "_m2", F.explode(_weeks_between(F.lit(1), F.least(F.col("_m1"), F.lit(weeks)))).alias("week"))
    counts = spread.groupBy("article_id", "week").agg(
        F.count(F.lit(1)).alias("_buyers"),
        F.count(F.when(F.col("_m2") >= F.col("week"), 1)).alias("_rep"))
    out = grid.join(counts, ["article_id", "week"], "left")
    ratio = F.when(F.coalesce("_buyers", F.lit(0)) > 0, F.col("_rep") / (F.col("_buyers") + F.lit(EPS))).otherwise(F.lit(0.0))
    return out.select("article_id", F.col("week").cast("int"), ratio.alias("ratio"))


def popularity(purchases: DataFrame, weeks: int = FEATURE_WEEKS, grid: DataFrame | None = None) -> DataFrame:
    """Over weeks >= w: sum of ``1 / (T_w - t + 1)``, ``T_w`` the latest purchase date of those weeks."""
    grid = grid if grid is not None else feature_grid(purchases, "article_id", weeks)
    latest = purchases.groupBy("week").agg(F.max("t_dat").alias("_mx"))
    tw = (latest.select(F.explode(_weeks_between(F.lit(1), F.least(F.col("week"), F.lit(weeks)))).alias("week"), "_mx")
          .groupBy("week").agg(F.max("_mx").alias("_T")))
    daily = purchases.groupBy("article_id", "t_dat", "week").agg(F.count(F.lit(1)).alias("n"))
    spread = daily.select("article_id", "t_dat", "n",
                          F.explode(_weeks_between(F.lit(1), F.least(F.col("week"), F.lit(weeks)))).alias("week"))
    # ``tw`` has one row per feature week.
    pop = (spread.join(F.broadcast(tw), "week")
           .groupBy("article_id", "week").agg(F.sum(F.col("n") / (F.datediff("_T", "t_dat") + 1)).alias("popularity")))
    out = grid.join(pop, ["article_id", "week"], "left")
    return out.select("article_id", F.col("week").cast("int"), F.coalesce("popularity", F.lit(0.0)).alias("popularity"))


def item_age(purchases: DataFrame, key: str = "article_id", weeks: int = FEATURE_WEEKS, grid: DataFrame | None = None,
             anchor: str = ANCHOR_DATE) -> DataFrame:
    """Days from the key's first real sale before ``end(w)`` to ``end(w)``; null when it has none yet."""
    grid = grid if grid is not None else feature_grid(purchases, key, weeks)
    first = purchases.groupBy(key).agg(F.min("t_dat").alias("_first"))
    end = week_end(F.col("week"), anchor)
    out = grid.join(first, key, "left")
    return out.select(key, F.col("week").cast("int"),
                      F.when(F.col("_first") < end, F.datediff(end, F.col("_first"))).cast("int").alias("first_dat"))


def sale_ratios(purchases: DataFrame, articles: DataFrame, weeks: int = FEATURE_WEEKS) -> DataFrame:
    """Article-to-product shares, rows-to-unique ratios and week-over-week trends (every denominator + 1e-6)."""
    i = week_sale(purchases, "article_id", weeks)
    prod = with_product(purchases, articles)
    pgrid = i.select("article_id", "week").join(articles.select("article_id", "product_code"), "article_id")
    p = week_sale(prod, "product_code", weeks, grid=pgrid.select("product_code", "week").distinct())
    j = (i.join(articles.select("article_id", "product_code"), "article_id", "left")
         .join(p.select("product_code", "week", *[F.col(c).alias(f"p_{c}") for c in ("sale", "lw_sale", "sale_uni", "lw_sale_uni")]),
               ["product_code", "week"], "left"))

    def r(a, b):
        return (F.col(a) / (F.col(b) + F.lit(EPS))).alias

    return j.select(
        "article_id", "week",
        r("sale", "p_sale")("i_sale_ratio"), r("sale_uni", "p_sale_uni")("i_sale_uni_ratio"),
        r("lw_sale", "p_lw_sale")("lw_i_sale_ratio"), r("lw_sale_uni", "p_lw_sale_uni")("lw_i_sale_uni_ratio"),
        r("sale", "sale_uni")("i_uni_ratio"), r("p_sale", "p_sale_uni")("p_uni_ratio"),
        r("lw_sale", "lw_sale_uni")("lw_i_uni_ratio"), r("p_lw_sale", "p_lw_sale_uni")("lw_p_uni_ratio"),
        ((F.col("sale") - F.col("lw_sale")) / (F.col("lw_sale") + F.lit(EPS))).alias("i_sale_trend"),
        ((F.col("p_sale") - F.col("p_lw_sale")) / (F.col("p_lw_sale") + F.lit(EPS))).alias("p_sale_trend"))


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


VELOCITY_COLUMNS = ["i_daily", "p_daily", "i_daily_ratio", "i_w_full_ratio", "i_2w_full_ratio", "p_w_full_ratio",
                    "p_2w_full_ratio", "i_week_above_daily", "p_week_above_full", "i_2w_above_daily", "p_2w_above_daily"]


def _product_features(purchases: DataFrame, articles: DataFrame, grid: DataFrame, weeks: int):
    prod = with_product(purchases, articles)
    pgrid = grid.join(articles.select("article_id", "product_code"), "article_id").select("product_code", "week").distinct()
    p_full = full_sale(prod, "product_code", weeks, grid=pgrid)
    p_week = week_sale(prod, "product_code", weeks, grid=pgrid)
    p_2w = period_sale(prod, "product_code", 14, weeks, grid=pgrid)
    return (pgrid.join(p_full.select("product_code", "week", F.col("full_sale").alias("p_full")), ["product_code", "week"], "left")
            .join(p_week.select("product_code", "week", F.col("sale").alias("p_sale")), ["product_code", "week"], "left")
            .join(p_2w.select("product_code", "week", F.col("sale").alias("p_2w")), ["product_code", "week"], "left"))


def sale_velocity(purchases: DataFrame, articles: DataFrame, weeks: int = FEATURE_WEEKS) -> DataFrame:
    """Lifetime daily sales of article and product (both over the article's age), and week and two-week comparisons.

    ``p_daily`` divides by the article's age and ``p_week_above_full`` subtracts
    the article total, by definition of these two features.
    """
    grid = feature_grid(purchases, "article_id", weeks)
    age = item_age(purchases, "article_id", weeks, grid)
    i_full = full_sale(purchases, "article_id", weeks, grid).select("article_id", "week", F.col("full_sale").alias("i_full"))
    i_week = week_sale(purchases, "article_id", weeks, grid).select("article_id", "week", F.col("sale").alias("i_sale"))
    i_2w = period_sale(purchases, "article_id", 14, weeks, grid).select("article_id", "week", F.col("sale").alias("i_2w"))
    prod = _product_features(purchases, articles, grid, weeks)
    j = (age.join(i_full, ["article_id", "week"]).join(i_week, ["article_id", "week"]).join(i_2w, ["article_id", "week"])
         .join(articles.select("article_id", "product_code"), "article_id", "left")
         .join(prod, ["product_code", "week"], "left"))
    i_daily = _div(F.col("i_full"), F.col("first_dat"))
    p_daily = _div(F.col("p_full"), F.col("first_dat"))
    return j.select(
        "article_id", "week",
        i_daily.alias("i_daily"), p_daily.alias("p_daily"), _div(i_daily, p_daily).alias("i_daily_ratio"),
        _div(F.col("i_sale"), F.col("i_full")).alias("i_w_full_ratio"), _div(F.col("i_2w"), F.col("i_full")).alias("i_2w_full_ratio"),
        _div(F.col("p_sale"), F.col("p_full")).alias("p_w_full_ratio"), _div(F.col("p_2w"), F.col("p_full")).alias("p_2w_full_ratio"),
        (F.col("i_sale") / 7.0 - i_daily).alias("i_week_above_daily"),
        (F.col("p_sale") / 7.0 - F.col("i_full")).alias("p_week_above_full"),
        (F.col("i_2w") / 14.0 - i_daily).alias("i_2w_above_daily"),
        (F.col("p_2w") / 14.0 - p_daily).alias("p_2w_above_daily"))


def category_sales(purchases: DataFrame, articles: DataFrame, weeks: int = FEATURE_WEEKS, type_col: str = "product_type_no",
                   anchor: str = ANCHOR_DATE) -> DataFrame:
    """Garment-type unique sales this and last week, trend, lifetime daily rate, and article/product rates relative to it.

    Articles missing from ``articles`` have rows with nulls.
    """
    typed = with_product(purchases, articles, type_col)
    grid = feature_grid(purchases, "article_id", weeks)
    tgrid = grid.join(articles.select("article_id", type_col), "article_id").select(type_col, "week").distinct()
    t_week = week_sale(typed, type_col, weeks, grid=tgrid)
    t_full = full_sale(typed, type_col, weeks, grid=tgrid)
    t_first = typed.groupBy(type_col).agg(F.min("t_dat").alias("_tfirst"))
    end = week_end(F.col("week"), anchor)
    t = (t_week.join(t_full, [type_col, "week"]).join(t_first, type_col, "left")
         .select(type_col, "week", F.col("sale_uni").alias("type_sale"), F.col("lw_sale_uni").alias("lw_type_sale"),
                 _div(F.col("full_sale"), F.when(F.col("_tfirst") < end, F.datediff(end, "_tfirst"))).alias("type_daily")))
    vel = sale_velocity(purchases, articles, weeks).select("article_id", "week", "i_daily", "p_daily")
    j = grid.join(articles.select("article_id", type_col), "article_id", "left").join(t, [type_col, "week"], "left") \
        .join(vel, ["article_id", "week"], "left")
    return j.select("article_id", F.col("week").cast("int"), F.col("type_sale").cast("long"), F.col("lw_type_sale").cast("long"),
                    ((F.col("type_sale") - F.col("lw_type_sale")) / (F.col("lw_type_sale") + F.lit(EPS))).alias("type_trend"),
                    "type_daily", _div(F.col("i_daily"), F.col("type_daily")).alias("i_type_ratio"),
                    _div(F.col("p_daily"), F.col("type_daily")).alias("p_type_ratio"))


def item_snapshot(purchases: DataFrame, label_weeks: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """For label week w: the article's last price and channel in week w + 1 and its week-(w+1) sale counts.

    Only week w + 1 and older rows are read for week w.
    """
    hi = max(label_weeks) + 1
    rows = purchases.filter(F.col("week").isin([w + 1 for w in label_weeks]))
    order = F.struct("t_dat", "customer_id", "_file", "_row")
    snap = rows.groupBy("article_id", "week").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), order)).alias("last_price"),
        F.max_by("sales_channel_id", F.when(F.col("sales_channel_id").isNotNull(), order)).alias("last_channel"),
        F.count(F.lit(1)).alias("sale"))
    grid = snap.select("article_id", "week")
    fs = full_sale(purchases, "article_id", hi, grid=grid).select("article_id", "week", "full_sale")
    out = snap.join(fs, ["article_id", "week"], "left")
    return out.select("article_id", (F.col("week") - 1).cast("int").alias("week"), "last_price",
                      F.col("last_channel").cast("int"), F.col("sale").cast("long"), F.col("full_sale").cast("long"))


def item_week_grid(candidate_articles: DataFrame, purchases: DataFrame, weeks: int = FEATURE_WEEKS) -> DataFrame:
    """Candidate articles times weeks ``1..weeks+1`` with the week's rows and ``valid = 1`` for real sales."""
    grid = candidate_articles.select("article_id").distinct().select(
        "article_id", F.explode(F.sequence(F.lit(1), F.lit(weeks + 1))).alias("week"))
    wk = _weekly_counts(purchases.filter((F.col("week") >= 1) & (F.col("week") <= weeks + 1)), "article_id")
    out = grid.join(wk, ["article_id", "week"], "left")
    return out.select("article_id", F.col("week").cast("int"), F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"),
                      F.when(F.coalesce("n", F.lit(0)) > 0, 1).otherwise(0).cast("int").alias("valid"))


def activity_features(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Mean purchase week of the article; first (oldest), last and mean week of the customer and their gap."""
    art = history.groupBy("article_id").agg(F.avg("week").alias("i_mean_week"))
    cust = history.groupBy("customer_id").agg(F.max("week").alias("u_first_week"), F.min("week").alias("u_last_week"),
                                              F.avg("week").alias("u_mean_week"))
    out = pairs.select("customer_id", "article_id").join(art, "article_id", "left").join(cust, "customer_id", "left")
    return out.select("customer_id", "article_id", "i_mean_week", F.col("u_first_week").cast("int"),
                      F.col("u_last_week").cast("int"), "u_mean_week",
                      (F.col("u_first_week") - F.col("u_last_week")).cast("int").alias("u_week_gap"))


def weighted_median(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for even counts).

    Values are first counted per (key, value), so a key with many repeated
    values costs one row per distinct value.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(Window.partitionBy(key)))
    lo = F.floor((F.col("_tot") + 1) / 2)
    hi = F.ceil((F.col("_tot") + 1) / 2)
    return cum.groupBy(key).agg(((F.min(F.when(F.col("_cum") >= lo, F.col(value))) +
                                  F.min(F.when(F.col("_cum") >= hi, F.col(value)))) / 2.0).alias(out))


def spend_features(pairs: DataFrame, history: DataFrame, snapshot: DataFrame, label_week: int = 1) -> DataFrame:
    """Purchases per week of activity, median price, and median minus the article's last price."""
    act = activity_features(pairs, history).select("customer_id", "article_id", "u_week_gap")
    rows = history.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    med = weighted_median(history, "customer_id", "price", "u_median_price")
    snap = snapshot.filter(F.col("week") == label_week).select("article_id", "last_price")
    out = (act.join(rows, "customer_id", "left").join(med, "customer_id", "left").join(snap, "article_id", "left"))
    return out.select("customer_id", "article_id", _div(F.col("_rows"), F.col("u_week_gap")).alias("u_rate"),
                      "u_median_price", (F.col("u_median_price") - F.col("last_price")).alias("price_gap"))


def trailing_year_sales(purchases: DataFrame, articles: DataFrame, label_weeks: Sequence[int] = (0, 1, 2, 3, 4, 5),
                        span: int = 52) -> DataFrame:
    """Article and product rows in weeks ``w+1 .. w+span`` and the share of week ``w+1`` in the article's year."""
    lo_w, hi_w = min(label_weeks), max(label_weeks)
    wk = _weekly_counts(purchases, "article_id")
    spread = wk.select("article_id", "n", "week", F.explode(_weeks_between(
        F.greatest(F.lit(lo_w), F.col("week") - span), F.least(F.lit(hi_w), F.col("week") - 1))).alias("w"))
    i = spread.groupBy("article_id", "w").agg(F.sum("n").alias("i_year"),
                                              F.sum(F.when(F.col("week") == F.col("w") + 1, F.col("n")).otherwise(0)).alias("_lw"))
    prod = with_product(purchases, articles)
    pk = _weekly_counts(prod, "product_code")
    pspread = pk.select("product_code", "n", F.explode(_weeks_between(
        F.greatest(F.lit(lo_w), F.col("week") - span), F.least(F.lit(hi_w), F.col("week") - 1))).alias("w"))
    p = pspread.groupBy("product_code", "w").agg(F.sum("n").alias("p_year"))
    out = (i.join(articles.select("article_id", "product_code"), "article_id", "left")
           .join(p, ["product_code", "w"], "left"))
    return out.select("article_id", F.col("w").cast("int").alias("week"), F.col("i_year").cast("long"),
                      F.col("p_year").cast("long"), (F.col("_lw") / F.col("i_year")).alias("lw_share"))


def fit_fill_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with a non-null value: ``fill = min - 1`` over the fitting rows."""
    mins = df.agg(*[F.min(c).alias(c) for c in columns])
    stacked = mins.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("fill"))
                                              for c in columns])).alias("s")).select("s.*")
    return stacked.filter(F.col("fill").isNotNull()).withColumn("fill", F.col("fill") - 1)


def apply_fill_values(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace nulls by the stored fill of each column; columns without a fill keep their nulls."""
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c) for c in df.columns])


def sanitize_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NaN -> 0 and +-infinity -> the largest finite value of that sign; nulls stay."""
    return df.select(*[finite(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def week_over_week(sales: DataFrame) -> DataFrame:
    """``r = (sale - lw_sale) / lw_sale`` in IEEE arithmetic (NaN and infinities kept) on ``week_sale`` rows."""
    return sales.select("article_id", "week", ieee_divide(F.col("sale") - F.col("lw_sale"), F.col("lw_sale")).alias("r"))
