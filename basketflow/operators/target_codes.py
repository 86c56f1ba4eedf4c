"""Category codes from labels, without a row's own label in its code.

A category's code is the mean label of its training rows, drawn towards the overall
mean while there are few. Training rows are put in a random order, and each row's code
knows only rows before it, so a model cannot read labels off the codes. Other rows get
the code of all training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The random order has so many steps; rows in one step do not know each other. No category has more rows than this to sort.
STEPS = 4096
PRIOR_ROWS = 10


def _code(total: Column, rows: Column, mean: float) -> Column:
    return (F.coalesce(total, F.lit(0)) + PRIOR_ROWS * mean) / (F.coalesce(rows, F.lit(0)) + PRIOR_ROWS)


def encode(table: DataFrame, columns: Sequence[str], keys: Sequence[str], seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``table`` with codes in place of the categories, and the codes for new rows as (column, category, code).

    Rows whose ``is_valid`` is false are for training; ``keys`` identify a row. A null
    or unknown category has the overall mean as its code, in ``codes`` under null.
    """
    train = table.filter(~F.col("is_valid"))
    mean = float(train.agg(F.avg("label")).first()[0] or 0.0)
    order = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(STEPS)).cast("int")
    coded, codes = table.withColumn("_step", F.when(~F.col("is_valid"), order).otherwise(STEPS)), None
    for column in columns:
        sums = train.filter(F.col(column).isNotNull()).groupBy(column, order.alias("_at")).agg(F.sum("label").alias("_sum"), F.count("*").alias("_rows"))
        ends = sums.select(column).distinct().select(column, F.lit(STEPS).alias("_at"), F.lit(0).alias("_sum"), F.lit(0).alias("_rows"))
        earlier = Window.partitionBy(column).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        before = sums.unionByName(ends).select(column, F.col("_at").alias("_step"), _code(F.sum("_sum").over(earlier), F.sum("_rows").over(earlier), mean).alias("_code"))
        coded = coded.join(before, [column, "_step"], "left").withColumn(column, F.coalesce("_code", F.lit(mean))).drop("_code")
        final = before.filter(F.col("_step") == STEPS).select(F.lit(column).alias("column"), F.col(column).cast("string").alias("category"), F.col("_code").alias("code"))
        final = final.unionByName(table.sparkSession.createDataFrame([(column, None, mean)], final.schema))
        codes = final if codes is None else codes.unionByName(final)
    return coded.select(*table.columns), codes
