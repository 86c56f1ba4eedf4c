"""Ordering helpers: per-group top-n, average ranks and global positions.

Ties follow one rule everywhere: score descending, then id ascending, so a
result never depends on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import materialize


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def top_n(df: DataFrame, by: str | Sequence[str], order: Sequence[Column], n: int | None,
          rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each ``by`` group in ``order`` (``row_number``, so no ties cross the cut).

    A filter directly on ``row_number`` lets Spark plan a group limit before the
    window sort. ``n=None`` keeps every row and only adds the rank.
    """
    if n is not None and n <= 0:
        raise ValueError(f"n must be positive, got {n}")
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w))
    if n is not None:
        out = out.filter(F.col(name) <= n)
    if rank_col is None:
        out = out.drop(name)
    return out


def average_rank(by: str | Sequence[str], value: Column, ascending: bool = True) -> Column:
    """Average rank of ``value`` within ``by``: tied rows share the mean of their 1-based positions."""
    order = value.asc() if ascending else value.desc()
    w_order = Window.partitionBy(*_cols(by)).orderBy(order)
    w_ties = Window.partitionBy(*(_cols(by) + [value]))
    return F.rank().over(w_order) + (F.count(F.lit(1)).over(w_ties) - 1) / F.lit(2.0)


def _offsets_by_partition(df: DataFrame, weight: str | None) -> DataFrame:
    """Per spark partition: the sum of ``weight`` (or rows) of all earlier partitions."""
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    per_part = df.groupBy("_pid").agg(amount.alias("_amt"))
    # One row per partition: a window without keys over at most a few thousand rows.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("_pid", F.coalesce(F.sum("_amt").over(w), F.lit(0)).cast("long").alias("_off"))


def global_positions(df: DataFrame, order: Sequence[str], weight: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Add ``_before``: the number of rows (or the sum of ``weight``) strictly before each row in ``order``.

    ``order`` must be a total order (unique keys). Rows are range-partitioned on
    ``order``; each range partition computes a running total in a window keyed
    by its partition id, and adds the totals of all earlier partitions (a table
    with one row per partition), so no single task sees all rows. The
    rows are stored with their partition ids first: range boundaries come from a
    sample, so two branches of a plan could otherwise disagree on them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    amount = F.col(weight) if weight else F.lit(1)
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(amount).over(w), F.lit(0)).cast("long"))
    offsets = _offsets_by_partition(ranged, weight)
    return (local.join(F.broadcast(offsets), "_pid", "left")
            .withColumn("_before", F.col("_local") + F.coalesce(F.col("_off"), F.lit(0)))
            .drop("_pid", "_local", "_off"))


def dense_index(values: DataFrame, column: str, index_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """``1 + position`` of each distinct ``column`` value in ascending order, without a one-partition window."""
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    pos = global_positions(distinct, [column], partitions=partitions)
    return pos.select(column, (F.col("_before") + 1).cast("int").alias(index_col))


def global_average_rank(df: DataFrame, group: str, value: str, rank_col: str = "avg_rank",
                        count_col: str = "group_rows") -> DataFrame:
    """Average ascending rank of ``value`` within ``group`` over the whole table, plus the group's row count.

    Rows are first reduced to distinct ``(group, value)`` with their multiplicity,
    so tied scores cost one row; the running count is then taken across range
    partitions (see ``global_positions``).
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_ties"))
    pos = global_positions(counts, [group, value], weight="_ties")
    # Group start and size come from an aggregate (one row per group), not a window.
    starts = pos.groupBy(group).agg(F.min("_before").alias("_start"), F.sum("_ties").alias("_n"))
    ranked = pos.join(starts, group).select(
        group, value,
        (F.col("_before") - F.col("_start") + (F.col("_ties") + 1) / F.lit(2.0)).alias(rank_col),
        F.col("_n").cast("long").alias(count_col))
    return df.join(ranked, [group, value], "left")
