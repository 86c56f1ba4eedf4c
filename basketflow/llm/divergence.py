"""Source divergence audit: how far the word use of each source lies from that of its peers.

Within a language, every source gets a smoothed share for each common term, in parts
per billion. Two sources differ by the sum of the differences of their shares. A
source far from all others is a template, a machine translation or a broken export
more often than a find; the terms that it overuses tell which.

The sums are rows of a sparse matrix product. A source walks through its own terms,
and the term-major index tells which peers use them too, so a dense accumulator with
one number per peer takes all differences and no pair is written down per term. Terms
that a source lacks still have a share, the zero baseline: the accumulator starts as
if no peer had any term, and each term in the index corrects it.

The index is dealt by term into blocks of bounded size. Terms are counted before they
are shuffled, so a source that holds much of the corpus costs no task more than
others. Null texts, languages and sources count as empty strings. Repeated rows count
each time. All numbers are exact integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import stored

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Rows of the term-major index in one block, and distinct terms that a task counts before it hands them on.
BLOCK_ROWS = 1_000_000
WAITING_TERMS = 300_000

_TERM_BYTES = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, with A to Z in lower case."""
    return text.encode().translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``n_docs`` of each term of each (lang, source); one row without a term for each of these."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, documents) in found.items():
                size = len(uses) + 1
                names = pa.array([None, *uses], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size), pa.array([source] * size), names, pa.array([0, *uses.values()], pa.int64()),
                     pa.array([0, *(documents[term] for term in uses)], pa.int64())],
                    ["lang", "source", "term", "n", "n_docs"],
                )
            found.clear()

        waiting = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                uses, documents = found[lang, source]
                waiting -= len(uses)
                words = terms(text)
                uses.update(words)
                documents.update(set(words))
                waiting += len(uses)
                if waiting > WAITING_TERMS:
                    yield from flush()
                    waiting = 0
        yield from flush()

    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = filled.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * n_terms)), exact for counts up to 10^18."""
    above = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + SMOOTHING * n_terms).cast("decimal(19,0)")) + 1


def _sums_of_distances(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point the sum of its distances to all values."""
    values = np.sort(values)
    before = np.append(0, np.cumsum(values))
    below = np.searchsorted(values, points)
    return points * (2 * below - len(values)) + before[-1] - 2 * before[below]


def _block_differences(term: np.ndarray, peer: np.ndarray, value: np.ndarray, zero: np.ndarray) -> Iterator[np.ndarray]:
    """For each peer its accumulator over the terms of a block.

    Sources without a term have the share ``zero``. What two sources differ by is the
    sum of both their numbers for each other.
    """
    index = np.lexsort((peer, term))  # by term, and within it by peer
    term, peer, value = term[index], peer[index], value[index]
    begins = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
    ends = np.repeat(np.append(begins[1:], len(term)), np.diff(np.append(begins, len(term)))) if len(term) else begins
    rows = np.argsort(peer, kind="stable")
    bounds = np.searchsorted(peer[rows], np.arange(len(zero) + 1))
    for k, own_zero in enumerate(zero):
        own = rows[bounds[k] : bounds[k + 1]]
        apart = np.abs(own_zero - zero)
        total = _sums_of_distances(value[own], zero) - len(own) * apart
        total[k + 1 :] += len(begins) * apart[k + 1 :]
        later = ends[own] - own - 1  # entries of the same terms that belong to later peers
        entries = np.arange(later.sum()) + np.repeat(own + 1 - np.cumsum(later) + later, later)
        mine, theirs, other = np.repeat(value[own], later), value[entries], peer[entries]
        both = np.abs(mine - theirs) - np.abs(mine - zero[other]) - np.abs(own_zero - theirs) + apart[other]
        np.add.at(total, other, both)
        yield total


def _compare_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches))
    lang = table["lang"][0].as_py()
    is_peer = table["term_id"].is_null().to_numpy()
    term = table["term_id"].fill_null(-1).to_numpy()
    peer, value = table["peer"].to_numpy(), table["share"].to_numpy()
    zero = np.zeros(is_peer.sum(), np.int64)
    zero[peer[is_peer]] = value[is_peer]
    others = np.arange(len(zero))
    for k, total in enumerate(_block_differences(term[~is_peer], peer[~is_peer], value[~is_peer], zero)):
        pairs = np.stack((np.minimum(others, k), np.maximum(others, k), total))[:, others != k]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * pairs.shape[1], pa.string()), *map(pa.array, pairs)], ["lang", "a", "b", "value"])


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Each source's difference from every other source of its language, and the terms it overuses most.

    Returns (lang, source, part, item, value, rank). For the part ``pair`` the item is
    the other source; for ``term`` it is a term whose share in the source is above that
    in the language. Only terms in at least ``min_documents`` documents of the language
    count. The rank goes by value, then item, and ends at ``top_terms`` for terms.
    """
    counts = stored(term_counts(docs), "term-counts")
    common = counts.filter("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
    common = common.filter(F.col("n_docs") >= min_documents).withColumn("term_id", F.monotonically_increasing_id())
    common = stored(common.drop("n_docs"), "common-terms")
    uses = stored(counts.join(common, ["lang", "term"]).drop("n_docs"), "term-uses")

    langs = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    peers = counts.filter("term IS NULL").select("lang", "source")
    peers = peers.join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1  # a row for each source of a language
    peers = stored(peers.na.fill(0).withColumn("peer", number.cast("long")), "sources")

    shared = uses.join(peers, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("n_terms")))
    over = F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = shared.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), over.alias("value")).filter("value > 0")
    overused = overused.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms)

    blocks = uses.count() // BLOCK_ROWS + 1
    entries = shared.select("lang", F.pmod(F.xxhash64("term_id"), F.lit(blocks)).alias("block"), "term_id", "peer", "share")
    zero = F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(0)
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    baselines = peers.select("lang", every_block, F.lit(None).cast("long").alias("term_id"), "peer", zero.alias("share"))
    differences = entries.unionByName(baselines).groupBy("lang", "block").applyInArrow(_compare_block, "lang string, a long, b long, value long")
    differences = stored(differences.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "differences")
    both_ways = differences.unionByName(differences.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    names = peers.select("lang", F.col("peer").alias("a"), "source")
    others = peers.select("lang", F.col("peer").alias("b"), F.col("source").alias("item"))
    pairs = both_ways.join(names, ["lang", "a"]).join(others, ["lang", "b"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(overused)
