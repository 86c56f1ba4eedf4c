"""Splitting hot keys of a self-join.

A key (one customer) may hold a large share of all rows, and a self-join on it
emits the square of its rows. The left side of such a key is split into
``ceil(rows / chunk)`` salted parts and the right side is replicated once per
part, so the pairs of one key are produced by many tasks of at most ``chunk``
left rows each. Keys below ``chunk`` rows keep a single part and are not
replicated. The result equals the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 5000


def split_self_join(left: DataFrame, right: DataFrame, keys: Sequence[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``keys`` with hot keys split into salted parts."""
    k = list(keys)
    parts = left.groupBy(*k).agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(chunk))).cast("int").alias("_parts"))
    salted_left = left.join(parts, k).withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.col("_parts")))
    salted_right = right.join(parts, k).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return salted_left.join(salted_right.drop("_parts"), [*k, "_salt"]).drop("_salt", "_parts")
