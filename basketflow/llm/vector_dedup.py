"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells. Each
vector lives in the cell of its nearest codewords. A search visits the cells in
order of their distance to the query (multi-sequence traversal) and compares the
query exactly, in double precision, with the vectors that live there. How many
cells it takes to reach the target recall is measured on a bounded set of queries,
whose true links are found by comparing them with all vectors.

Only vectors with equal, non-null labels are compared. Vectors that are null,
empty or zero, or that hold null or non-finite numbers, link with nothing.
Identical vectors are searched once and counted as often as they occur. Crowded
cells are split into blocks that different tasks compare; a block reports sums
and a spanning forest of its links instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import components
from basketflow.llm.storage import small_or_shuffled, stored

MIN_COSINE = 0.93
TARGET_RECALL = 0.99
SAMPLE_ROWS = 8_000
QUERY_ROWS = 4_000
MIN_LINKED_QUERIES = 200
MIN_PROBES = 4
MAX_CODEWORDS = 1_024
CELL_ROWS = 200
BLOCK_ROWS = 1_000


class MultiIndex:
    """The codebooks and the number of cells that a search visits."""

    def __init__(self, sample: np.ndarray, codewords: int) -> None:
        half = sample.shape[1] // 2
        self.books = [_codebook(part, codewords) for part in (sample[:, :half], sample[:, half:])]
        self.probes = min(MIN_PROBES, len(self.books[0]) * len(self.books[1]))

    def cells(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The nearest cells of each vector in order of distance; the first is where it lives."""
        half = self.books[0].shape[1]
        lists = []
        for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books):
            distance = (book**2).sum(axis=1) - 2 * part @ book.T
            order = np.argsort(distance, axis=1, kind="stable")[:, :probes]
            lists.append((order, np.take_along_axis(distance, order, axis=1)))
        (left, near_left), (right, near_right) = lists
        # Of two sorted lists, the pair at ranks (i, j) has (i + 1) * (j + 1) pairs that are no farther,
        # so only pairs with that product within the number of probes can be visited.
        i, j = np.indices((left.shape[1], right.shape[1])).reshape(2, -1)
        near = (i + 1) * (j + 1) <= probes
        i, j = i[near], j[near]
        visit = np.argsort(near_left[:, i] + near_right[:, j], axis=1, kind="stable")[:, :probes]
        cell = left[:, i].astype(np.int64) * len(self.books[1]) + right[:, j]
        return np.take_along_axis(cell, visit, axis=1)

    def ranks(self, queries: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many cells the search of each query visits until it reaches the home of the vector beside it."""
        half = self.books[0].shape[1]
        near = []
        for side, book in zip((slice(None, half), slice(half, None)), self.books):
            size = (book**2).sum(axis=1)
            near.append((size - 2 * queries[:, side] @ book.T, (size - 2 * others[:, side] @ book.T).argmin(axis=1)))
        (left, home_left), (right, home_right) = near
        found = np.empty(len(queries), np.int64)
        for k in range(len(queries)):
            reach = left[k, home_left[k]] + right[k, home_right[k]]
            found[k] = np.searchsorted(np.sort(right[k]), reach - left[k] - 1e-12).sum() + 1
        return found

    def calibrate(self, queries: np.ndarray, others: np.ndarray, links: np.ndarray, recall: float) -> None:
        """Sets the number of probes with which searches find the given share of true links.

        Beside each query stands one of its links, drawn from all ``links`` that it
        has. The share is reached twice: with all links counted alike, and with all
        groups counted alike, so that a large group does not speak for small ones.
        """
        needed = np.minimum(self.ranks(queries, others), self.ranks(others, queries))
        order = np.argsort(needed)
        for weight in (links, 1 / (links + 1)):
            reached = np.cumsum(weight[order]) / weight.sum()
            self.probes = max(self.probes, int(needed[order][np.searchsorted(reached, recall - 1e-12)]))


def _codebook(points: np.ndarray, codewords: int, rounds: int = 10) -> np.ndarray:
    """k-means centres, started from evenly spread points."""
    centres = points[np.linspace(0, len(points) - 1, min(codewords, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _neighbours(unit: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector another one in a random direction at the given cosine."""
    aside = np.random.default_rng(0).normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    return cosine * unit + np.sqrt(1 - cosine**2) * aside / np.where(length > 0, length, 1)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same ids as all the links (a, b) do, at most one per id."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
            kept.append((x, y))
    return kept


def compare(queries: pd.DataFrame, homes: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of the vectors that visit a cell with those that live there.

    A link that the other vector's search finds too is counted here for the query
    only, because it is counted for the other one there.
    """
    x, y = (_unit(np.array(part["embedding"].tolist(), np.float64)) for part in (queries, homes))
    i, j = np.nonzero(x @ y.T >= min_cosine)
    ids = queries["vec_id"].to_numpy(), homes["vec_id"].to_numpy()
    different = ids[0][i] != ids[1][j]
    i, j = i[different], j[different]
    visited = np.array(homes["cells"].tolist(), np.int64)
    mutual = np.zeros(len(i), bool)
    home = np.array([cells[0] for cells in queries["cells"]], np.int64)
    for probe in range(visited.shape[1]):
        mutual |= visited[j, probe] == home[i]
    found = np.bincount(i, weights=homes["copies"].to_numpy()[j], minlength=len(queries))
    returned = np.bincount(j[~mutual], weights=queries["copies"].to_numpy()[i[~mutual]], minlength=len(homes))
    links = _forest(ids[0][i], ids[1][j])
    return pd.DataFrame({
        "a": np.concatenate([ids[0], ids[1], np.array([p[0] for p in links], np.int64)]),
        "b": [None] * (len(queries) + len(homes)) + [p[1] for p in links],
        "n": np.concatenate([found, returned, np.zeros(len(links))]).astype(np.int64),
    }).astype({"b": "Int64"}).query("n > 0 or b.notna()")


def true_links(vectors: DataFrame, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of at most ``QUERY_ROWS`` vectors, those with links among all ``vectors``; a random link of each; and their numbers of links.

    Each task compares its vectors with all queries of equal label and returns one row per query at most.
    """
    asked = vectors.select("vec_id", "embedding", "label").orderBy(F.xxhash64("vec_id", F.lit("query"))).limit(QUERY_ROWS).toPandas()
    asked_ids, asked_labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
    asked_unit = _unit(np.array(asked["embedding"].tolist(), np.float64))
    of_label = {label: np.flatnonzero(asked_labels == label) for label in set(asked_labels)}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(len(asked_ids), np.int64)
        luck = np.full(len(asked_ids), np.iinfo(np.int64).max)
        link = np.zeros_like(asked_unit)
        for batch in batches:
            for label, part in batch.groupby("label"):
                queries = of_label.get(label, [])
                if not len(queries):
                    continue
                unit = _unit(np.array(part["embedding"].tolist(), np.float64))
                linked = (asked_unit[queries] @ unit.T >= min_cosine) & (asked_ids[queries][:, None] != part["vec_id"].to_numpy())
                count[queries] += linked.sum(axis=1)
                drawn = np.where(linked, part["luck"].to_numpy(), np.iinfo(np.int64).max)
                best = drawn.argmin(axis=1)
                drawn = drawn[np.arange(len(queries)), best]
                better = drawn < luck[queries]
                luck[queries[better]], link[queries[better]] = drawn[better], unit[best[better]]
        found = np.flatnonzero(count)
        if len(found):
            yield pd.DataFrame({"query": found, "n": count[found], "luck": luck[found], "link": list(link[found])})

    rows = vectors.select("vec_id", "embedding", "label", F.xxhash64("vec_id", F.lit("link")).alias("luck"))
    parts = rows.mapInPandas(search, "query long, n long, luck long, link array<double>")
    found = parts.groupBy("query").agg(F.sum("n").alias("n"), F.min_by("link", "luck").alias("link")).toPandas()  # one row per query at most
    links = np.array(found["link"].tolist(), np.float64).reshape(-1, asked_unit.shape[1])
    return asked_unit[found["query"].to_numpy(np.int64)], links, found["n"].to_numpy(np.float64)


def build_index(vectors: DataFrame, rows: int, target_recall: float = TARGET_RECALL, min_cosine: float = MIN_COSINE) -> MultiIndex | None:
    """An index for about ``rows`` vectors, its codebooks fitted on at most ``SAMPLE_ROWS`` of them; none without vectors."""
    chosen = vectors.select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    if not len(chosen):
        return None
    sample = _unit(np.array(chosen["embedding"].tolist(), np.float64))
    index = MultiIndex(sample, int(np.clip(np.sqrt(rows / CELL_ROWS), 2, MAX_CODEWORDS)))
    queries, others, links = true_links(vectors, min_cosine)
    missing = max(0, MIN_LINKED_QUERIES - len(queries))
    if missing:  # links are rare: neighbours at the least cosine, the hardest to find, stand in for them
        more = np.resize(sample, (missing, sample.shape[1]))
        queries, others = np.vstack([queries, more]), np.vstack([others, _neighbours(more, min_cosine)])
        links = np.append(links, np.ones(missing))
    index.calibrate(queries, others, links, target_recall)
    return index


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, target_recall: float = TARGET_RECALL) -> DataFrame:
    """One row per vector of (vec_id, embedding, label): its number of links and its component."""
    rows = vectors.select("vec_id", "embedding", "label")
    numbers = F.col("embedding")
    usable = (
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size(numbers) > 0)
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    )
    key = F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256)
    keyed = rows.select("vec_id", "embedding", "label", F.when(F.coalesce(usable, F.lit(False)), key).alias("key"))
    distinct = stored(
        keyed.filter("key IS NOT NULL").groupBy("key")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label")),
        "vectors",
    )
    index = build_index(distinct, distinct.count(), target_recall, min_cosine)
    if index is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(np.array(batch.column("embedding").to_pylist(), np.float64))
            cells = index.cells(unit, index.probes)
            lists = pa.array(cells.tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    kinds = {field.name: field.dataType.simpleString() for field in distinct.schema}
    fields = "vec_id", "copies", "embedding", "label"
    schema = ", ".join(f"{name} {kinds[name]}" for name in fields) + ", cells array<bigint>"
    visits = stored(distinct.select(*fields).mapInArrow(visit, schema), "visits")

    # Crowded cells are cut into blocks on both sides, and each pair of blocks is compared in a group of its own.
    placed = visits.select("*", F.col("cells")[0].alias("cell"))
    visiting = visits.select("*", F.explode("cells").alias("cell"))
    blocks = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    sizes = placed.groupBy("label", "cell").agg(blocks.alias("home_blocks")).join(visiting.groupBy("label", "cell").agg(blocks.alias("query_blocks")), ["label", "cell"])
    sizes = small_or_shuffled(stored(sizes, "cells"))

    def block(total: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(total)).cast("int")

    def every_block(total: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(total) - 1))

    columns = ["label", "cell", "vec_id", "copies", "embedding", "cells"]
    queries = visiting.join(sizes, ["label", "cell"]).select(*columns, block("query_blocks").alias("query_block"), every_block("home_blocks").alias("home_block"), F.lit(True).alias("asks"))
    homes = placed.join(sizes, ["label", "cell"]).select(*columns, every_block("query_blocks").alias("query_block"), block("home_blocks").alias("home_block"), F.lit(False).alias("asks"))

    def compare_block(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        return compare(group[asks], group[~asks], min_cosine) if asks.any() and not asks.all() else pd.DataFrame({"a": [], "b": [], "n": []})

    found = queries.unionByName(homes).groupBy("label", "cell", "query_block", "home_block").applyInPandas(compare_block, "a long, b long, n long")
    found = stored(found, "found")
    counts = found.groupBy(F.col("a").alias("_first")).agg(F.sum("n").alias("_n"))
    groups = components(found.filter("b IS NOT NULL").select("a", "b")).withColumnRenamed("component_id", "_component")
    classes = distinct.select("key", F.col("vec_id").alias("_first"), "copies").join(counts, "_first", "left")
    classes = classes.join(groups, F.col("_first") == F.col("id"), "left").select(F.col("key").alias("_key"), "_first", "copies", "_n", "_component")
    joined = keyed.select("vec_id", "key").join(classes, F.col("key") == F.col("_key"), "left")
    return joined.select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("_n", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_component", "_first", "vec_id").alias("component_id"),
    )
