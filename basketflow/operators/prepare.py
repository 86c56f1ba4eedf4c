"""Preparation: id maps, encodings, derived attributes and the time split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.dates import ANCHOR_DATE, lit_date, week_end, week_number, week_start
from basketflow.functions.ids import pad_article_id
from basketflow.functions.ranking import dense_index

# Garment types that mark an article as female when its index group and department say nothing.
FEMALE_TYPES = [
    "Bra", "Underwear Tights", "Leggings/Tights", "Hair clip", "Hair string", "Hair/alice band", "Bikini top",
    "Skirt", "Dress", "Earring", "Alice band", "Straw hat", "Necklace", "Ballerinas", "Blouse", "Beanie",
    "Giftbox", "Pumps", "Bootie", "Heeled sandals", "Nipple covers", "Hair ties", "Underwear corset",
    "Bra extender", "Underdress", "Underwear set", "Sarong", "Leg warmers", "Hairband", "Tote bag", "Earrings",
    "Flat shoes", "Heels", "Cap", "Shoulder bag", "Headband", "Baby Bib", "Cross-body bag", "Bumbag",
]
FEMALE_DEPARTMENT_WORDS = ["girl", "ladies"]
MALE_DEPARTMENT_WORDS = ["boy", "men"]

# Garment types worn in summer (season 1) and in winter (season 2).
SUMMER_TYPES = [
    "Sunglasses", "Hat/brim", "Sandals", "Flat shoe", "Heeled sandals", "Polo shirt", "Dress", "T-shirt",
    "Skirt", "Vest top", "Swimwear top", "Swimsuit", "Swimwear bottom", "Bikini top", "Shorts",
]
WINTER_TYPES = [
    "Beanie", "Felt hat", "Outdoor overall", "Long John", "Pyjama bottom", "Hat/beanie", "Leggings/Tights",
    "Hoodie", "Underwear Tights", "Pyjama set", "Boots", "Cardigan", "Sweater", "Jacket", "Scarf", "Coat",
    "Gloves", "Outdoor Waistcoat",
]

# Right-closed age bins: bin i holds edge[i] < age <= edge[i + 1].
AGE_EDGES = [-1, 19, 29, 39, 49, 59, 69, 119]

ARTICLE_CODE_COLUMNS = [
    "product_code", "product_type_no", "product_group_name", "graphical_appearance_no", "colour_group_code",
    "perceived_colour_value_id", "perceived_colour_master_id", "department_no", "index_code", "index_group_no",
    "section_no", "garment_group_no",
]
CUSTOMER_CODE_COLUMNS = ["FN", "Active", "club_member_status", "fashion_news_frequency", "postal_code"]


# ---------------------------------------------------------------- id maps

def id_map(master: DataFrame, column: str, pad: bool = False) -> DataFrame:
    """``(raw_id, idx)``: 1 + the position of the raw id in ascending order of the distinct ids."""
    ids = master.select((pad_article_id(F.col(column)) if pad else F.col(column)).alias("raw_id"))
    return dense_index(ids, "raw_id", "idx")


def encode_column(df: DataFrame, column: str, mapping: DataFrame, out: str | None = None) -> DataFrame:
    """Replace raw ids by their index (left join: an unknown id becomes null)."""
    m = mapping.select(F.col("raw_id").alias(column), F.col("idx").alias(out or f"{column}_idx"))
    return df.join(m, column, "left")


def encode_ids(purchases: DataFrame, customers: DataFrame, articles: DataFrame) -> DataFrame:
    """Distinct purchase pairs with both dense indices and their row count ``n_rows``."""
    pairs = purchases.groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = encode_column(pairs, "customer_id", id_map(customers, "customer_id"), "customer_idx")
    out = encode_column(out, "article_id", id_map(articles, "article_id", pad=True), "article_idx")
    return out.select("customer_id", "article_id", "customer_idx", "article_idx", "n_rows")


def decode_lists(encoded: DataFrame, customer_map: DataFrame, article_map: DataFrame,
                 user_col: str = "customer_id", list_col: str = "articles") -> DataFrame:
    """Map a user index and an ordered list of article indices back to raw ids, keeping order and repeats.

    The list is exploded with its positions, joined to the article map, and
    regrouped in position order; the per-user list is bounded by its input list.
    """
    exploded = encoded.select(user_col, F.posexplode(list_col).alias("_p", "_a"))
    amap = article_map.select(F.col("idx").alias("_a"), F.col("raw_id").alias("_raw"))
    joined = exploded.join(amap, "_a", "left")
    regrouped = joined.groupBy(user_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_p", "_raw"))), lambda s: s["_raw"]).alias(list_col))
    cmap = customer_map.select(F.col("idx").alias(user_col), F.col("raw_id").alias("_cid"))
    return regrouped.join(cmap, user_col, "left").select(F.col("_cid").alias("customer_id"), list_col)


# ---------------------------------------------------------------- derived attributes

def item_gender_expr(female_types: Sequence[str] = FEMALE_TYPES, female_words: Sequence[str] = FEMALE_DEPARTMENT_WORDS,
                     male_words: Sequence[str] = MALE_DEPARTMENT_WORDS) -> Column:
    d = F.lower(F.col("department_name"))
    female = F.col("product_type_name").isin(list(female_types))
    for w in female_words:
        female = female | d.contains(w)
    male = F.lit(False)
    for w in male_words:
        male = male | d.contains(w)
    return (F.when(F.col("index_group_name") == "Ladieswear", 2)
            .when(F.col("index_group_name") == "Menswear", 1)
            .when(F.coalesce(female, F.lit(False)), 2)
            .when(F.coalesce(male, F.lit(False)), 1)
            .otherwise(0))


def item_gender(articles: DataFrame, **lists) -> DataFrame:
    """Gender flag of each article: 2 female, 1 male, 0 unknown."""
    return articles.select("article_id", item_gender_expr(**lists).cast("int").alias("article_gender"))


def item_season(articles: DataFrame, summer: Sequence[str] = SUMMER_TYPES, winter: Sequence[str] = WINTER_TYPES) -> DataFrame:
    """Season flag: 1 summer, 2 winter, 0 all-season, by exact garment type name."""
    t = F.col("product_type_name")
    s = F.when(t.isin(list(summer)), 1).when(t.isin(list(winter)), 2).otherwise(0)
    return articles.select("article_id", s.cast("int").alias("season_type"))


def user_gender(purchases: DataFrame, customers: DataFrame, articles: DataFrame, share: float = 0.8) -> DataFrame:
    """2 or 1 when at least ``share`` of all the customer's rows are female or male articles; else 0.

    Rows of unknown articles count in the total; customers without rows get 0.
    """
    g = item_gender(articles).select(pad_article_id(F.col("article_id")).alias("article_id"), "article_gender")
    per_article = purchases.groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (per_article.join(g, "article_id", "left").groupBy("customer_id").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("article_gender") == 2, F.col("n")).otherwise(0)).alias("f"),
        F.sum(F.when(F.col("article_gender") == 1, F.col("n")).otherwise(0)).alias("m")))
    ug = (F.when(F.col("f") / F.col("total") >= share, 2).when(F.col("m") / F.col("total") >= share, 1).otherwise(0))
    return (customers.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", F.coalesce(ug, F.lit(0)).cast("int").alias("user_gender")))


def age_bin_expr(age: Column, edges: Sequence[int] = AGE_EDGES) -> Column:
    """Right-closed bins ``edge[i] < age <= edge[i+1]``, numbered from 0; a null age counts as 0."""
    a = F.coalesce(age, F.lit(0))
    expr = None
    for i in range(len(edges) - 1):
        cond = (a > edges[i]) & (a <= edges[i + 1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def age_bins(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", age_bin_expr(F.col("age")).alias("age_bin"))


def purchase_ability(history: DataFrame, customers: DataFrame, quantiles: Sequence[float] = (0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Spending quintile: how many interpolated quantile edges of the customers' mean prices lie below theirs.

    The edges are exact percentiles over one value per customer (one global
    aggregate); customers without a priced purchase get null.
    """
    means = history.filter(F.col("price").isNotNull()).groupBy("customer_id").agg(F.avg("price").alias("mean_price"))
    known = means.join(customers.select("customer_id"), "customer_id", "left_semi")
    edges = known.agg(F.percentile("mean_price", list(quantiles)).alias("edges")).scalar()
    below = F.lit(0)
    for i in range(1, len(quantiles) + 1):
        below = below + F.when(F.element_at(edges, i) < F.col("mean_price"), 1).otherwise(0)
    return (customers.select("customer_id").join(known, "customer_id", "left")
            .select("customer_id", F.when(F.col("mean_price").isNotNull(), below).cast("int").alias("purchase_ability")))


def label_codes(df: DataFrame, key: str, columns: Sequence[str], text: dict[str, Column] | None = None) -> DataFrame:
    """Encode each column as 1 + the position of its text form among the column's distinct texts (code-point order).

    Each column's distinct texts form a small table; its dense index is joined back.
    """
    text = text or {}
    base = df.select(key, *[text.get(c, F.col(c).cast("string")).alias(c) for c in columns])
    out = base
    for c in columns:
        codes = dense_index(base.select(c), c, f"_{c}_code")
        out = out.join(codes, c, "left").drop(c).withColumnRenamed(f"_{c}_code", c)
    return out.select(key, *columns)


def label_encode_articles(articles: DataFrame, columns: Sequence[str] = ARTICLE_CODE_COLUMNS) -> DataFrame:
    return label_codes(articles, "article_id", columns)


def label_encode_customers(customers: DataFrame, columns: Sequence[str] = CUSTOMER_CODE_COLUMNS) -> DataFrame:
    """Nulls become -1 first; doubles are written with one decimal, strings as they are."""
    types = dict(customers.dtypes)
    text = {}
    for c in columns:
        if types[c] == "double":
            text[c] = F.coalesce(F.col(c), F.lit(-1.0)).cast("string")
        else:
            text[c] = F.coalesce(F.col(c).cast("string"), F.lit("-1"))
    return label_codes(customers, "customer_id", columns, text)


# ---------------------------------------------------------------- calendar and split

def week_calendar(purchases: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """One row per week from 0 to the week of the earliest purchase: ``week_start``, ``week_end``, ``n_rows``."""
    spark = purchases.sparkSession
    last_week = purchases.agg(F.max("week")).scalar()
    weeks = spark.range(0, 1).select(F.explode(F.sequence(F.lit(0), F.greatest(last_week, F.lit(0)))).alias("week"))
    counts = purchases.groupBy("week").agg(F.count(F.lit(1)).alias("n_rows"))
    return (weeks.join(counts, "week", "left")
            .select(F.col("week").cast("int"), week_start(F.col("week"), anchor).alias("week_start"),
                    week_end(F.col("week"), anchor).alias("week_end"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def label_lists(purchases: DataFrame, start: str, end: str) -> DataFrame:
    """Per customer with purchases in ``[start, end)``: article ids by date, then file order, repeats kept."""
    rows = purchases.filter((F.col("t_dat") >= lit_date(start)) & (F.col("t_dat") < lit_date(end)))
    return rows.groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("t_dat", "_file", "_row", "article_id"))),
                    lambda s: s["article_id"]).alias("labels"))


def target_users(sample_submission: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct submission customers present in ``customers`` with their dense index; all customers when it is empty."""
    idx = id_map(customers, "customer_id").select(F.col("raw_id").alias("customer_id"), F.col("idx").alias("customer_idx"))
    listed = sample_submission.select("customer_id").distinct()
    chosen = idx.join(listed, "customer_id", "left_semi")
    everyone = idx.filter(~sample_submission.exists())
    return chosen.unionByName(everyone)


def targets_of(sample_submission: DataFrame, customers: DataFrame) -> DataFrame:
    """Target customer ids only (no index), the form the rules take."""
    listed = sample_submission.select("customer_id").distinct()
    chosen = customers.select("customer_id").distinct().join(listed, "customer_id", "left_semi")
    everyone = customers.select("customer_id").distinct().filter(~sample_submission.exists())
    return chosen.unionByName(everyone)
