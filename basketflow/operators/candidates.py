"""Collecting and merging rule candidates.

Rule rows are ``(customer_id, article_id, method, score)``. Normalising and
gating are keyed by ``method``; merging is keyed by ``(customer_id, article_id)``
and done in one aggregation; ranks within a customer are windows partitioned
by customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.ranking import average_rank, global_average_rank, top_n
from basketflow.functions.stats import inverse_normal_cdf
from basketflow.session import materialize

QUANTILE_CLIP = 1e-7


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- normalising

def quantile_normalize(rows: DataFrame) -> DataFrame:
    """Per method: score -> standard-normal quantile of ``(average rank - 1) / (n - 1)``, clipped."""
    rows = materialize(rows)  # the ranks are joined back to the rows: each rule runs once
    ranked = global_average_rank(rows, "method", "score", "_r", "_n")
    q = F.when(F.col("_n") == 1, F.lit(0.5)).otherwise((F.col("_r") - 1) / (F.col("_n") - 1))
    q = F.least(F.greatest(q, F.lit(QUANTILE_CLIP)), F.lit(1 - QUANTILE_CLIP))
    return ranked.withColumn("score", inverse_normal_cdf(q)).select(*rows.columns)


def minmax_normalize(rows: DataFrame) -> DataFrame:
    """Per method: ``(s - min) / (max - min)``; a constant method scores 0."""
    rows = materialize(rows)  # read twice: each rule runs once
    bounds = rows.groupBy("method").agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    scaled = F.when(F.col("_hi") > F.col("_lo"), (F.col("score") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(0.0)
    # One row per method: joined without dealing all rows to one task per method.
    return rows.join(F.broadcast(bounds), "method").withColumn("score", scaled).select(*rows.columns)


def normalize(rows: DataFrame, norm_type: str = "quantile") -> DataFrame:
    if norm_type == "quantile":
        return quantile_normalize(rows)
    if norm_type == "minmax":
        return minmax_normalize(rows)
    raise ValueError(f"unknown normalisation {norm_type!r}")


def exclude_items(rows: DataFrame, filters: Sequence[DataFrame]) -> DataFrame:
    """Drop rows whose article is in any filter table (an ``article_id`` column)."""
    if not filters:
        return rows
    banned = _union([f.select("article_id") for f in filters]).distinct()
    return rows.join(banned, "article_id", "left_anti").select(*rows.columns)


# ---------------------------------------------------------------- positive-rate gate

def _label_customers(labels: DataFrame) -> DataFrame:
    return labels.select("customer_id").distinct()


def positive_rate(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Per method, over rows of customers with labels: ``n_rows``, ``n_positive``, ``positive_rate``."""
    lab = labels.select("customer_id", "article_id").distinct().withColumn("_pos", F.lit(1))
    has = _label_customers(labels).withColumn("_lc", F.lit(True))
    marked = rows.join(has, "customer_id", "left").join(lab, ["customer_id", "article_id"], "left")
    agg = marked.groupBy("method").agg(
        F.count(F.when(F.col("_lc"), 1)).alias("n_rows"),
        F.count(F.when(F.col("_lc") & (F.col("_pos") == 1), 1)).alias("n_positive"))
    return agg.withColumn("positive_rate", F.try_divide(F.col("n_positive"), F.col("n_rows").cast("double")))


def gate_cuts(rows: DataFrame, labels: DataFrame, min_pos_rate: float) -> DataFrame:
    """The gate decision per method: ``(method, keep, cut)``.

    A method at or above the minimum keeps everything (``cut`` null). Otherwise
    its label customers' rows are average-ranked by score; cuts ``R, R-1, ...``
    above 0 are tried from the largest rank ``R``; the largest cut whose rate
    exceeds the minimum wins, else the best-rate cut (larger on ties) if its
    rate equals the minimum, else the method is dropped (``keep`` false).
    """
    rates = positive_rate(rows, labels)
    lab = labels.select("customer_id", "article_id").distinct().withColumn("_pos", F.lit(1))
    lc = _label_customers(labels)
    lrows = rows.join(lc, "customer_id", "left_semi").join(lab, ["customer_id", "article_id"], "left")
    ranked = lrows.withColumn("_rank", average_rank(["method", "customer_id"], F.col("score"), ascending=False))
    per_rank = ranked.groupBy("method", "_rank").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.col("_pos")).alias("_hits"))
    # Cumulative counts over the distinct ranks of a method: bounded by the longest candidate list.
    w = Window.partitionBy("method").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_rank.select("method", "_rank", F.sum("_rows").over(w).alias("_cr"), F.sum("_hits").over(w).alias("_ch"))
    tops = per_rank.groupBy("method").agg(F.max("_rank").alias("_R"))
    cuts = tops.select("method", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_R")).cast("int") - 1)).alias("_k"), "_R") \
        .select("method", (F.col("_R") - F.col("_k")).alias("cut")).filter(F.col("cut") > 0)
    # For each cut, the cumulative counts at the largest rank not above it.
    at = (cuts.join(cum, "method").filter(F.col("_rank") <= F.col("cut"))
          .groupBy("method", "cut").agg(F.max_by(F.struct("_cr", "_ch"), F.col("_rank")).alias("_c")))
    at = at.select("method", "cut", (F.col("_c._ch") / F.col("_c._cr")).alias("_rate"))
    gated = rates.filter(F.col("positive_rate").isNull() | (F.col("positive_rate") < min_pos_rate)).select("method")
    choice = at.join(gated, "method", "left_semi").groupBy("method").agg(
        F.max(F.when(F.col("_rate") > min_pos_rate, F.col("cut"))).alias("_above"),
        F.max_by(F.struct("_rate", "cut"), F.struct("_rate", "cut")).alias("_best"))
    chosen = choice.select(
        "method",
        F.coalesce(F.col("_above"), F.when(F.col("_best._rate") == min_pos_rate, F.col("_best.cut"))).alias("cut"))
    untouched = rates.filter(F.col("positive_rate") >= min_pos_rate).select(
        "method", F.lit(True).alias("keep"), F.lit(None).cast("double").alias("cut"))
    trimmed = rates.select("method").join(gated, "method", "left_semi").join(chosen, "method", "left") \
        .select("method", F.col("cut").isNotNull().alias("keep"), "cut")
    return untouched.unionByName(trimmed)


def apply_cuts(rows: DataFrame, cuts: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Keep rows by a cut table; trimmed methods keep ranks <= cut (label customers only when labels are given).

    Methods missing from the table keep all their rows, so a week without
    labels passes through when it has no cuts of its own.
    """
    c = cuts.select("method", "keep", F.col("cut").alias("_cut"))
    j = rows.join(c, "method", "left")
    if labels is not None:
        lc = _label_customers(labels).withColumn("_lc", F.lit(True))
        j = j.join(lc, "customer_id", "left")
    else:
        j = j.withColumn("_lc", F.lit(True))
    ranked = j.withColumn("_rank", average_rank(["method", "customer_id"], F.col("score"), ascending=False))
    keep = (F.col("keep").isNull()
            | (F.col("keep") & F.col("_cut").isNull())
            | (F.col("keep") & F.col("_lc").isNotNull() & (F.col("_rank") <= F.col("_cut"))))
    return ranked.filter(keep).select(*rows.columns, F.col("_cut").alias("cut"))


def positive_rate_gate(rows: DataFrame, labels: DataFrame | None, min_pos_rate: float = 0.01) -> DataFrame:
    """Trim or drop rules below ``min_pos_rate`` (see ``gate_cuts``); without labels nothing is gated."""
    if labels is None:
        return rows.withColumn("cut", F.lit(None).cast("double"))
    return apply_cuts(rows, gate_cuts(rows, labels, min_pos_rate), labels)


def collect_rules(rule_rows: Sequence[DataFrame], labels: DataFrame | None, filters: Sequence[DataFrame] = (),
                  min_pos_rate: float = 0.01, norm: bool = True, norm_type: str = "quantile",
                  cuts: DataFrame | None = None) -> DataFrame:
    """Normalise each rule, drop filtered articles, gate by positive rate and stack the survivors.

    ``cuts`` (from ``gate_cuts`` of another week) replaces the gate, for the
    test week that has no labels.
    """
    # Every step is keyed by method, so all rules go through each step together.
    x = _union(list(rule_rows))
    x = normalize(x, norm_type) if norm else x
    x = exclude_items(x, filters)
    # The gate reads the normalised rows in several branches: write them once.
    x = materialize(x)
    x = apply_cuts(x, cuts) if cuts is not None else positive_rate_gate(x, labels, min_pos_rate)
    return x.select("customer_id", "article_id", "method", "score")


def candidate_lists(collected: DataFrame, targets: DataFrame, method_order: Sequence[str]) -> DataFrame:
    """One article list per target: rule order, then score descending, article ascending; ``[]`` when none."""
    order = F.create_map(*[x for i, m in enumerate(method_order) for x in (F.lit(m), F.lit(i))])
    keyed = collected.withColumn("_o", F.coalesce(order[F.col("method")], F.lit(len(method_order))))
    lists = keyed.groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_o", (-F.col("score")).alias("_s"), "article_id"))),
                    lambda s: s["article_id"]).alias("articles"))
    return (targets.select("customer_id").join(lists, "customer_id", "left")
            .select("customer_id", F.coalesce("articles", F.array().cast("array<string>")).alias("articles")))


# ---------------------------------------------------------------- merging

def standardize_candidates(rows: DataFrame, method_col: str = "method", score_col: str = "score",
                           customer_col: str = "customer_id", item_col: str = "article_id") -> DataFrame:
    """Check the columns and rename to ``source_method`` and ``source_score`` (double)."""
    missing = [c for c in (method_col, score_col, customer_col, item_col) if c not in rows.columns]
    if missing:
        raise KeyError(f"candidate table lacks columns {missing}")
    return rows.select(F.col(customer_col).alias("customer_id"), F.col(item_col).alias("article_id"),
                       F.col(method_col).alias("source_method"), F.col(score_col).cast("double").alias("source_score"))


def _indexed(frames: Sequence[DataFrame]) -> DataFrame:
    return _union([f.withColumn("_idx", F.lit(i)) for i, f in enumerate(frames)])


def merge_candidates(frames: Sequence[DataFrame], keep: str = "best_score", keep_methods: bool = True) -> DataFrame:
    """Merge standardised frames per ``(customer_id, article_id)`` in one aggregation.

    ``best_score`` keeps the highest score and its method (earlier frame wins
    ties); ``sum_scores`` sums and labels the row ``ensemble``. ``source_methods``
    lists the distinct proposing methods in frame order.
    """
    if keep not in ("best_score", "sum_scores"):
        raise ValueError(f"unknown merge mode {keep!r}")
    if not frames:
        empty = empty_merged(SparkSession.active())
        return empty if keep_methods else empty.drop("source_methods")
    u = _indexed(frames)
    methods = F.transform(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("_idx", "source_method")))), lambda s: s["source_method"])
    methods = F.array_distinct(methods)
    if keep == "best_score":
        aggs = [F.max("source_score").alias("source_score"),
                F.max_by("source_method", F.struct(F.col("source_score"), (-F.col("_idx")).alias("_n"))).alias("source_method")]
    else:
        aggs = [F.sum("source_score").alias("source_score"), F.lit("ensemble").alias("source_method")]
    if keep_methods:
        aggs.append(methods.alias("source_methods"))
    out = u.groupBy("customer_id", "article_id").agg(*aggs)
    cols = ["customer_id", "article_id", "source_method", "source_score"] + (["source_methods"] if keep_methods else [])
    return out.select(*cols)


def empty_merged(spark) -> DataFrame:
    return spark.createDataFrame([], "customer_id string, article_id string, source_method string, "
                                     "source_score double, source_methods array<string>")


def topk_per_user(candidates: DataFrame, k: int = 200, score_col: str = "source_score", rank_col: str = "source_rank") -> DataFrame:
    """Each customer's ``k`` best rows by score (ties article ascending) with a 1-based rank."""
    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")
    return top_n(candidates, "customer_id", [F.col(score_col).desc(), F.col("article_id").asc()], k, rank_col)


def generate_candidates(rule_rows: Sequence[DataFrame], keep: str = "sum_scores", per_rule: int = 200,
                        total: int = 500, targets: DataFrame | None = None) -> DataFrame:
    """Standardise each rule, keep its top ``per_rule`` per customer, merge, keep the top ``total`` with ranks.

    Scores stay raw. ``targets`` optionally restricts the customers first.
    """
    frames = []
    for r in rule_rows:
        s = standardize_candidates(r)
        if targets is not None:
            s = s.join(targets.select("customer_id"), "customer_id", "left_semi")
        frames.append(topk_per_user(s, per_rule).drop("source_rank"))
    merged = merge_candidates(frames, keep)
    return topk_per_user(merged, total).select("customer_id", "article_id", "source_method", "source_score",
                                               "source_methods", "source_rank")


def candidate_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select("customer_id", "article_id").distinct()


# ---------------------------------------------------------------- wide form

def pivot_rule_scores(rows: DataFrame, methods: Sequence[str]) -> DataFrame:
    """One row per pair and one summed score column per known method (lower-cased), null when absent."""
    wide = rows.groupBy("customer_id", "article_id").pivot("method", list(methods)).agg(F.sum("score"))
    return wide.select("customer_id", "article_id", *[F.col(f"`{m}`").cast("double").alias(m.lower()) for m in methods])


def minmax_fusion(wide: DataFrame, score_cols: Sequence[str], max_rank: float = 50.0) -> DataFrame:
    """Sum of min-max scaled score columns (nulls count 0) and its average rank per customer, cut at ``max_rank``."""
    # All column bounds come from one aggregate row, read once as a scalar subquery.
    bounds = wide.agg(F.struct(*[F.min(c).alias(f"lo_{c}") for c in score_cols],
                               *[F.max(c).alias(f"hi_{c}") for c in score_cols])).scalar()
    fused = F.lit(0.0)
    for c in score_cols:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        scaled = F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))
        fused = fused + F.coalesce(F.when(F.col(c).isNotNull(), scaled), F.lit(0.0))
    j = wide
    out = j.withColumn("fused", fused)
    out = out.withColumn("fused_rank", average_rank("customer_id", F.col("fused"), ascending=False))
    return out.filter(F.col("fused_rank") <= max_rank).select("customer_id", "article_id", *score_cols, "fused", "fused_rank")
