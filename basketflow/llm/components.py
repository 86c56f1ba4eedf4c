"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked id of (a, b) with the smallest id that links lead to, as (id, component_id).

    In each round every id moves to its smallest neighbour and on to where that
    one moved, and the links follow. At least half of the ids that are still
    linked drop out, so the rounds grow with the logarithm of the longest chain.
    Links are aggregated before they are shuffled and never gathered by id.
    """
    live = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    ids = live.select(F.col("a").alias("id")).union(live.select("b")).distinct()
    found = ids.select("id", F.col("id").alias("component_id"))
    moves = []
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        nearest = stored(nearest, "moves")
        further = nearest.select(F.col("a").alias("_a"), F.col("to").alias("_to"))
        move = stored(nearest.join(further, F.col("to") == F.col("_a")).select("a", F.col("_to").alias("to")), "moves")
        moves.append(move)
        start, end = move.select("a", F.col("to").alias("x")), move.select(F.col("a").alias("b"), F.col("to").alias("y"))
        moved = live.join(start, "a").join(end, "b").filter("x <> y")
        live = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    for move in moves:
        step = move.select(F.col("a").alias("_a"), "to")
        found = found.join(step, F.col("component_id") == F.col("_a"), "left").select("id", F.coalesce("to", "component_id").alias("component_id"))
    return found
