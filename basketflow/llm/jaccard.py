"""Near-duplicate texts by the Jaccard similarity of their word shingles.

A document's set holds the hashes of its distinct five-word shingles, upper and
lower case alike; a text with fewer words is one shingle. Documents with a
similarity of at least ``MIN_PERCENT`` are linked. No link between groups is lost:

1. Equal sets are one document from here on.
2. Documents that share a minimum hash are compared with a few leaders. Those that
   are similar form groups.
3. The token-group matrix holds, for each token, the groups with a member that has
   it early in its token order. Two similar sets share such a token, and its rank
   bounds their overlap. Only groups whose bound lets them qualify are opened: first
   a few delegates are compared, then, if none is similar and the union of the
   group's tokens covers enough of the document, all members.

Tokens that many groups have come last in the order, so boilerplate brings few
documents together. The order decides how much is compared, never what is linked.

Null and empty texts, and texts of white space, have no set and no links. A null id
cannot be linked; it gets the component of its exact copies, if any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import components
from basketflow.llm.storage import small_or_shuffled, stored
from basketflow.llm.text_arrays import FOLD_ASCII, byte_rows, mix, window_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
LEADERS = 4
DELEGATES = 8
#: Share of the groups on which common tokens are counted, and the count that makes a token common.
COUNTED_SHARE = 16
COMMON_COUNT = 4
#: Common tokens are kept as bits of a map of this fixed size.
MAP_BITS = 1 << 25
_WORD_BITS = 32_768  # of one row of Spark's bitmap functions
_SEEDS = np.random.default_rng(5).integers(1, 2**63, LEADERS, dtype=np.uint64)


def shingle_set(data: np.ndarray) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    words = word_hashes(FOLD_ASCII[data])
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def _signed(values: list | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def profiles(docs: DataFrame) -> DataFrame:
    """The size, a 128-bit checksum and the minimum hashes of each document's set."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, least = [], [], []
            for data in byte_rows(batch.column(1)):
                tokens = shingle_set(data)
                sizes.append(len(tokens))
                sums.append((tokens.sum(dtype=np.uint64), mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64)))
                least.append([mix(tokens ^ seed).min() for seed in _SEEDS] if len(tokens) else [0] * LEADERS)
            sums, least = np.array(sums, np.uint64).reshape(-1, 2), np.array(least, np.uint64).reshape(-1, LEADERS)
            minima = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * LEADERS, pa.int32()), _signed(least.ravel()))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), _signed(sums[:, 0].copy()), _signed(sums[:, 1].copy()), minima]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum_1", "sum_2", "minima"])

    return docs.select("doc_id", "text").mapInArrow(profile, f"doc_id {kind}, n_shingles long, sum_1 long, sum_2 long, minima array<long>")


def leader_pairs(documents: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that share a minimum hash; each hash has one leader b, chosen by another rule per hash."""
    hashes = documents.select("doc_id", F.posexplode("minima").alias("k", "hash"))
    luck = F.xxhash64("doc_id")
    rules = [F.min("doc_id"), F.max("doc_id"), F.min_by("doc_id", luck), F.max_by("doc_id", luck)]
    chosen = hashes.groupBy("k", "hash").agg(F.count("*").alias("_n"), *(rule.alias(f"_{k}") for k, rule in enumerate(rules)))
    leader = F.element_at(F.array(*(f"_{k}" for k in range(len(rules)))), F.col("k") + 1)
    leaders = chosen.filter("_n > 1").select("k", "hash", leader.alias("b"))
    pairs = hashes.join(leaders, ["k", "hash"]).filter("doc_id <> b")
    return pairs.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents in the one-column table ``ids``."""
    wanted = small_or_shuffled(ids.toDF("_id"))
    return docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("_id"), "left_semi")


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose sets are similar, computed from the texts."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = stored(pairs.select("a").union(pairs.select("b")).distinct(), "ids")
    texts = texts_of(docs, ids)
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            kept = []
            names = batch.column("b").to_pylist()
            for name, data_a, data_b in zip(names, byte_rows(batch.column("text_a")), byte_rows(batch.column("text_b"))):
                if name != last:
                    last, other = name, shingle_set(data_b)
                own = shingle_set(data_a)
                common = len(np.intersect1d(own, other, assume_unique=True))
                kept.append(100 * common >= MIN_PERCENT * (len(own) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(check, f"a {kind}, b {kind}"), "similar")


def set_tokens(texts: DataFrame) -> DataFrame:
    """All tokens of the documents' sets, one row each."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(byte_rows(batch.column(1))):
                found = shingle_set(data)
                ids = batch.column(0).take(pa.array(np.full(len(found), row)))
                yield pa.RecordBatch.from_arrays([_signed(found), ids], ["token", "doc_id"])

    return texts.select("doc_id", "text").mapInArrow(tokens, f"token long, doc_id {kind}")


def common_tokens(texts: DataFrame) -> np.ndarray:
    """A bit map of the tokens that occur in many of ``texts``, by their lowest bits."""
    found = set_tokens(texts).groupBy("token").count().filter(F.col("count") >= COMMON_COUNT)
    bit = F.pmod("token", F.lit(MAP_BITS)) + 1  # Spark's bitmaps count from 1
    rows = found.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in rows.collect():  # at most MAP_BITS / _WORD_BITS rows
        start = (row["row"] - 1) * _WORD_BITS // 8
        bits[start : start + _WORD_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def early_tokens(texts: DataFrame, common: Callable[[], np.ndarray]) -> DataFrame:
    """The tokens of each document that a similar one must share one of.

    A pair with sizes n and m that meets at a token needs ``reach`` of both to be
    at least four times the size of the other: similar sets share 4/9 of n + m
    tokens, and no more than the tokens from this one on can be shared.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = common()
        for batch in batches:
            rows, sizes, found, reaches = [], [], [], []
            for row, data in enumerate(byte_rows(batch.column(1))):
                tokens = shingle_set(data)
                if not (n := len(tokens)):
                    continue
                place = tokens & np.uint64(MAP_BITS - 1)
                late = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                count = n - -(-MIN_PERCENT * n // 100) + 1
                found.append(tokens[np.argsort(late, kind="stable")[:count]])
                reaches.append(9 * np.arange(n, n - count, -1) - 4 * n)
                rows.append(np.full(count, row))
                sizes.append(np.full(count, n))
            if found:
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate(found)), ids, pa.array(np.concatenate(sizes), pa.int32()), pa.array(np.concatenate(reaches), pa.int32())],
                    ["token", "doc_id", "n", "reach"],
                )

    return texts.select("doc_id", "text").mapInArrow(emit, f"token long, doc_id {kind}, n int, reach int")


def qualified_groups(tokens: DataFrame, members: DataFrame) -> DataFrame:
    """Documents (a, n) and the other groups in which a similar document may be.

    ``tokens`` has the early tokens that several documents share, ``members`` the
    group of each document. Of two groups, the members of the smaller one ask.
    """
    placed = tokens.join(members, "doc_id")
    matrix = placed.groupBy("token", "group_id", "group_size").agg(F.max("reach").alias("far"), F.min("n").alias("least"))
    groups = matrix.select("token", F.col("group_id").alias("other"), F.col("group_size").alias("other_size"), "far", "least")
    smaller = (F.col("group_size") < F.col("other_size")) | ((F.col("group_size") == F.col("other_size")) & (F.col("group_id") > F.col("other")))
    found = placed.join(groups, "token").filter(smaller & (F.col("far") >= 4 * F.col("n")) & (F.col("reach") >= 4 * F.col("least")))
    return found.select(F.col("doc_id").alias("a"), "n", "other", "other_size").distinct()


def delegates(members: DataFrame) -> DataFrame:
    """Up to DELEGATES members (b, m) of each group: all of a small one."""
    member = F.struct(F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"))
    ranked = [F.min_by(member, F.xxhash64(F.lit(k), "doc_id")).alias(f"_{k}") for k in range(DELEGATES)]
    large = members.filter(F.col("group_size") > DELEGATES).groupBy("group_id").agg(*ranked)
    chosen = large.select("group_id", F.explode(F.array_distinct(F.array(*(f"_{k}" for k in range(DELEGATES))))).alias("_d")).select("group_id", "_d.b", "_d.m")
    small = members.filter(F.col("group_size") <= DELEGATES).select("group_id", F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"))
    return chosen.union(small)


def group_unions(asking: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """The tokens of the groups that are asked, one row each; ``core`` marks those that most members have."""
    asked = members.join(asking.select(F.col("other").alias("group_id")).distinct(), "group_id").select("doc_id", "group_id", "group_size")
    tokens = set_tokens(texts_of(docs, asked.select("doc_id"))).join(asked, "doc_id")
    return tokens.groupBy("token", F.col("group_id").alias("other"), "group_size").count().select("token", "other", (2 * F.col("count") > F.col("group_size")).alias("core"))


def overlapping(asking: DataFrame, unions: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``asking`` whose document shares enough tokens with all members of the group together.

    No member can share more than the group's token union does.
    """
    own = set_tokens(texts_of(docs, asking.select("a").distinct())).withColumnRenamed("doc_id", "a").join(asking, "a")
    shared = own.join(unions, ["token", "other"]).groupBy("a", "n", "other").count()
    return shared.filter(100 * F.col("count") >= MIN_PERCENT * F.col("n")).select("a", "n", "other")


def deviations(placed: DataFrame, unions: DataFrame, docs: DataFrame) -> DataFrame:
    """How the documents of ``placed`` (doc_id, group_id, asks) differ from their group's core.

    A document deviates by each core token that it lacks and by each of its other
    tokens. Two documents of sizes n and m that lack x and y of c core tokens and
    have s deviations in common share c - x - y + s tokens. So they are similar
    when 18 * s is at least the sum of their weights, 8 * n + 18 * x - 9 * c each.

    One row per deviation, with the number ``left`` of those from it on, in an order
    that holds for the whole group; one more row, without a token, per document.
    """
    ids, groups = (placed.schema[name].dataType.simpleString() for name in ("doc_id", "group_id"))
    # A core has at most twice as many tokens as the average member.
    cores = unions.filter("core").groupBy(F.col("other").alias("group_id")).agg(F.collect_list("token").alias("core"))

    def deviate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(byte_rows(batch.column("text"))):
                own = shingle_set(data)
                core = np.array(batch.column("core")[row].as_py() or [], np.int64).view(np.uint64)
                lacking = np.setdiff1d(core, own)
                found = np.concatenate((np.setdiff1d(own, core, assume_unique=True), lacking))
                weight = 8 * len(own) + 18 * len(lacking) - 9 * len(core)
                same = batch.select(["doc_id", "group_id", "asks"]).take(pa.array(np.full(len(found) + 1, row)))
                tokens = pa.concat_arrays([_signed(found), pa.nulls(1, pa.int64())])
                left = pa.array(np.arange(len(found), -1, -1), pa.int32())
                yield pa.RecordBatch.from_arrays([*same.columns, tokens, left, pa.array(np.full(len(left), weight), pa.int64())], [*same.schema.names, "token", "left", "weight"])

    texts = docs.select("doc_id", "text").join(placed, "doc_id").join(cores, "group_id", "left")
    return texts.select("doc_id", "group_id", "asks", "text", "core").mapInArrow(deviate, f"doc_id {ids}, group_id {groups}, asks boolean, token long, left int, weight long")


def pairs_inside(asking: DataFrame, members: DataFrame, unions: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of asking documents and members that link each document with a group if any member is similar.

    A document is first held against the member with the least weight. If those two
    cannot do without common deviations, neither can it and any other member, and
    it meets those that share one early enough. Few members share a deviation.
    """
    opened = asking.select(F.col("other").alias("group_id")).distinct()
    placed = members.join(opened, "group_id").select("doc_id", "group_id", F.lit(False).alias("asks"))
    placed = stored(placed.union(asking.select("a", "other", F.lit(True))), "placed")
    found = stored(deviations(placed, unions, docs), "deviations")
    tokens, whole = found.filter("token IS NOT NULL"), found.filter("token IS NULL")

    central = whole.filter("NOT asks").groupBy("group_id").agg(F.min_by("doc_id", "weight").alias("b"), F.min("weight").alias("least"))
    nearest = stored(whole.filter("asks").join(central, "group_id").select("group_id", F.col("doc_id").alias("a"), "b", "weight", "least"), "nearest")
    apart = nearest.filter("weight + least > 0")
    bounds = apart.groupBy("group_id").agg(F.min("weight").alias("bound"))

    ask = tokens.filter("asks").withColumnRenamed("doc_id", "a").join(apart.select("group_id", "a", "least"), ["group_id", "a"])
    ask = ask.filter("18 * left >= weight + least").select("group_id", "token", "a", F.col("left").alias("left_a"), F.col("weight").alias("weight_a"))
    inside = tokens.filter("NOT asks").withColumnRenamed("doc_id", "b").join(bounds, "group_id").filter("18 * left >= weight + bound")
    early = 18 * F.least("left_a", "left") >= F.col("weight_a") + F.col("weight")
    met = ask.join(inside, ["group_id", "token"]).filter(early).select("a", "b")
    return met.union(nearest.filter("weight + least <= 0").select("a", "b")).distinct()


def _pairs(asking: DataFrame, inside: DataFrame) -> DataFrame:
    """Pairs (a, b) of the asking documents and those of the groups they ask, where the sizes allow similarity."""
    sizes_fit = 100 * F.least("n", "m") >= MIN_PERCENT * F.greatest("n", "m")
    return asking.join(inside.withColumnRenamed("group_id", "other"), "other").filter(sizes_fit).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document of (doc_id, text): the size of its set, and the smallest id that links lead to."""
    spark = docs.sparkSession
    found = stored(profiles(docs), "profiles")
    checksum = ["n_shingles", "sum_1", "sum_2"]
    classes = found.filter("n_shingles > 0").groupBy(*checksum).agg(F.min("doc_id").alias("first"), F.first("minima").alias("minima"))
    classes = stored(classes, "classes")
    distinct = classes.filter("first IS NOT NULL").select(F.col("first").alias("doc_id"), "n_shingles", "minima")

    links = similar(stored(leader_pairs(distinct), "pairs"), docs)
    grouped = components(links)
    members = distinct.join(grouped, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("group_id"))
    members = stored(members, "members")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members = stored(members.join(sizes, "group_id"), "members")

    counted = members.filter((F.col("doc_id") == F.col("group_id")) & (F.pmod(F.xxhash64("doc_id"), F.lit(COUNTED_SHARE)) == 0))
    common = spark.sparkContext.broadcast(common_tokens(texts_of(docs, counted.select("doc_id"))))
    tokens = early_tokens(texts_of(docs, members.select("doc_id")), lambda: common.value)
    tokens = tokens.withColumn("_n", F.expr("count(*) OVER (PARTITION BY token)")).filter("_n > 1").drop("_n")
    asking = stored(qualified_groups(stored(tokens, "tokens"), members), "asking")

    # Most links with a large group show up among a few of its members; only then is the rest of it opened.
    links = links.union(similar(stored(_pairs(asking, delegates(members)), "pairs"), docs))
    joined = stored(components(links), "joined")
    own, theirs = joined.toDF("_a", "_own"), joined.toDF("_other", "_theirs")
    apart = asking.filter(F.col("other_size") > DELEGATES).join(own, F.col("a") == F.col("_a"), "left").join(theirs, F.col("other") == F.col("_other"), "left")
    apart = stored(apart.filter(F.col("_own").isNull() | ~F.col("_own").eqNullSafe(F.col("_theirs"))).select("a", "n", "other"), "apart")
    unions = stored(group_unions(apart, members, docs), "unions")
    apart = stored(overlapping(apart, unions, docs), "apart")
    links = links.union(similar(stored(pairs_inside(apart, members, unions, docs), "pairs"), docs))

    final = components(links).withColumnRenamed("component_id", "_component")
    classes = classes.drop("minima").join(final, F.col("first") == F.col("id"), "left").select(*(F.col(c).alias(f"_{c}") for c in checksum), "first", "_component")
    same = [F.col(c) == F.col(f"_{c}") for c in checksum]
    return found.join(classes, same, "left").select("doc_id", "n_shingles", F.coalesce("_component", "first", "doc_id").alias("component_id"))
