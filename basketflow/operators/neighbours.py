"""Each article's strongest neighbours over all customers' purchase sequences.

Every pair of positions of a sequence adds a weight to its pair of articles, so
the pairs are the square of what a customer bought. They are summed in memory:
articles are dealt into blocks, and a block gets the sequences that hold its
articles. Only sequences and the kept neighbours are shuffled, never the pairs.

An article with more than ``part_pairs`` pairs is spread over several tasks, whose
sums are added up afterwards. A sequence is one array, so it must fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.ranking import dense_index, top_n
from basketflow.session import materialize

#: A sequence is copied into each block that holds one of its articles: few and large blocks shuffle less.
BLOCK_PAIRS = 64_000_000
LEAST_BLOCKS = 24
PART_PAIRS = 4_000_000

#: Weight of each pair from its two positions (0-based) and the sequence's length; NaN leaves the pair out.
Weigh = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _pair_sums(own: pa.ListArray, items: pa.ListArray, weigh: Weigh | None, chunk: int):
    """Yields ``(item, neighbour, weight)`` arrays, sorted by both ids, for whole articles at a time."""
    values, starts = items.flatten().to_numpy(), items.value_lengths().to_numpy().cumsum()
    lengths = items.value_lengths().to_numpy().astype(np.int64)
    starts = starts - lengths
    row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
    at = own.flatten().to_numpy().astype(np.int64)
    order = np.argsort(values[starts[row] + at], kind="stable")
    row, at = row[order], at[order]
    item, size = values[starts[row] + at].astype(np.int64), lengths[row]
    width, before = int(values.max()) + 1, np.cumsum(size) - size
    first = np.flatnonzero(np.r_[True, item[1:] != item[:-1]])
    cuts = first[np.r_[True, before[first][1:] // chunk != before[first][:-1] // chunk]]
    for lo, hi in zip(cuts, np.r_[cuts[1:], len(item)]):
        n = size[lo:hi]
        which = np.repeat(np.arange(lo, hi), n)
        other = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        apart = other != at[which]
        which, other = which[apart], other[apart]
        pair = item[which] * width + values[starts[row[which]] + other]
        if weigh is None:
            pairs, weight = np.unique(pair, return_counts=True)
        else:
            w = weigh(at[which], other, size[which])
            pair, w = pair[~np.isnan(w)], w[~np.isnan(w)]
            order = np.argsort(pair, kind="stable")
            pair, w = pair[order], w[order]
            begin = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else np.array([], np.int64)
            pairs, weight = pair[begin], np.add.reduceat(w, begin) if len(begin) else w
        yield pairs // width, pairs % width, weight.astype(np.float64)


def _strongest(item: np.ndarray, neighbour: np.ndarray, weight: np.ndarray, top_k: int, min_neighbours: int) -> np.ndarray:
    """Positions of each article's ``top_k`` neighbours, if it has enough of them."""
    order = np.lexsort((neighbour, -weight, item))
    _, begin, count = np.unique(item, return_index=True, return_counts=True)
    rank = np.arange(len(item)) - np.repeat(begin, count)
    return order[(rank < top_k) & (np.repeat(count, count) >= min_neighbours)]


def strongest_neighbours(rows: DataFrame, order: Sequence[str] | None, weigh: Weigh | None, top_k: int, min_neighbours: int = 1,
                         group_cols: Sequence[str] = (), block_pairs: int = BLOCK_PAIRS, part_pairs: int = PART_PAIRS) -> DataFrame:
    """``(article_id, neighbour_id, weight, rank)``: the ``top_k`` neighbours by summed weight, ties neighbour ascending.

    A customer's sequence are their rows in ``order``, or their distinct articles
    if that is None. ``weigh`` None counts each pair as one. Articles with fewer than
    ``min_neighbours`` distinct neighbours are left out; ``group_cols`` keeps groups apart.
    """
    keys = list(group_cols)
    index = materialize(dense_index(rows, "article_id", "item"))
    numbered = rows.select("customer_id", "article_id", *keys, *(order or [])).join(index, "article_id")
    items = F.collect_set("item") if order is None else F.transform(
        F.array_sort(F.collect_list(F.struct(*order, "item"))), lambda r: r["item"])
    baskets = materialize(numbered.groupBy("customer_id", *keys).agg(items.alias("items"))
                          .select(*keys, "items", F.monotonically_increasing_id().alias("basket")))

    size = F.size("items").cast("long")
    blocks = baskets.agg(F.greatest(F.ceil(F.sum(size * size) / F.lit(block_pairs)), F.lit(LEAST_BLOCKS)).cast("int")).scalar()
    places = baskets.select(*keys, size.alias("n"), F.explode("items").alias("item")).groupBy(*keys, "item").agg(
        F.ceil(F.sum("n") / F.lit(part_pairs)).alias("parts"))
    # Articles with several parts have a block of their own, numbered below zero.
    block = F.when(F.col("parts") > 1, -F.col("item")).otherwise(F.pmod(F.hash("item"), blocks))
    own = (baskets.select(*keys, "basket", F.posexplode("items").alias("at", "item")).join(places, [*keys, "item"])
           .groupBy("basket", block.alias("block"), F.pmod(F.xxhash64("basket"), "parts").alias("part"))
           .agg(F.collect_list("at").alias("own")))

    def sums(table: pa.Table) -> pa.Table:
        whole = table["block"][0].as_py() >= 0
        found = []
        for item, neighbour, weight in _pair_sums(table["own"].combine_chunks(), table["items"].combine_chunks(), weigh, part_pairs):
            kept = _strongest(item, neighbour, weight, top_k, min_neighbours) if whole else slice(None)
            found.append((item[kept], neighbour[kept], weight[kept]))
        item, neighbour, weight = (np.concatenate(c) for c in zip(*found))
        return pa.table({**{k: pa.repeat(table[k][0], len(item)) for k in keys}, "item": item.astype(np.int32),
                         "neighbour": neighbour.astype(np.int32), "weight": weight, "whole": np.full(len(item), whole)})

    schema = "".join(f"{k} {dict(rows.dtypes)[k]}, " for k in keys) + "item int, neighbour int, weight double, whole boolean"
    parts = own.join(baskets, "basket").select(*keys, "block", "part", "own", "items").groupBy(*keys, "block", "part").applyInArrow(sums, schema)
    summed = parts.groupBy(*keys, "item", "neighbour").agg(F.sum("weight").alias("weight"), F.first("whole").alias("whole"))
    enough = F.col("whole") | (F.count(F.lit(1)).over(Window.partitionBy(*keys, "item")) >= min_neighbours)
    kept = summed.withColumn("_enough", enough).filter("_enough")
    best = top_n(kept, [*keys, "item"], [F.col("weight").desc(), F.col("neighbour").asc()], top_k, "rank")
    return (best.join(index, "item").join(index.select(F.col("article_id").alias("neighbour_id"), F.col("item").alias("neighbour")), "neighbour")
            .select(*keys, "article_id", "neighbour_id", "weight", "rank"))
