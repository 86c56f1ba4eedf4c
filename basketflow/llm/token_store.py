"""Token ids of a corpus as raw binary shards, with constant-time access by document key.

A shard holds nothing but the ids of its documents, one after another, as
little-endian unsigned numbers. Documents stand in ascending key order across the
shards. A minimal perfect hash maps each key to one slot of an index; the slot
holds a fingerprint of the key, the shard and the position. Unknown keys are
recognised by their fingerprint (one in four billion slips through).

The index is split into parts by key hash, so that a task builds or reads one
part of bounded size. Lookups go to the parts first, then to the shards in
storage order.

Keys may repeat or be null: the documents of one key are numbered by ``copy`` from
0, in the order of their texts. Null and empty texts hold only the end id. A task
that runs again writes new files, and only the files of the finished attempt are
referred to.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import new_folder, small_or_shuffled, stored
from basketflow.llm.text_arrays import mix
from basketflow.llm.token_ids import encoder

KEYS_PER_PART = 500_000
#: Bits of a hash level per key that is still to be placed.
SPREAD = 1.6
_MAX_LEVELS = 200


@dataclass
class TokenStore:
    """Where a store's parts are: ``shards`` and ``index`` have one row per file."""

    shards: DataFrame
    index: DataFrame
    parts: int


class PerfectHash:
    """Maps n known keys, each given as two 64-bit hashes, to the numbers 0 to n - 1.

    Each level is a bit map in which the keys that land alone set their bit; the
    others try the next level. A key's number is the rank of its bit.
    """

    def __init__(self, words: np.ndarray, levels: np.ndarray) -> None:
        self.words, self.levels = words, levels  # levels: the first bit of each level, and the end
        self.ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @staticmethod
    def _bits(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(first + second * np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        maps, levels = [], [0]
        while len(first):
            if len(levels) > _MAX_LEVELS:
                raise ValueError("keys must differ")
            size = -(-int(len(first) * SPREAD) // 64) * 64 or 64
            bits = cls._bits(first, second, len(levels) - 1, size)
            alone = np.bincount(bits, minlength=size) == 1
            maps.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(levels[-1] + size)
            crowded = ~alone[bits]
            first, second = first[crowded], second[crowded]
        return cls(np.concatenate(maps) if maps else np.zeros(0, "<u8"), np.array(levels))

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that are not known."""
        found = np.full(len(first), -1, np.int64)
        for level in range(len(self.levels) - 1):
            open_keys = np.flatnonzero(found < 0)
            start, end = int(self.levels[level]), int(self.levels[level + 1])
            bits = start + self._bits(first[open_keys], second[open_keys], level, end - start)
            words, within = self.words[bits >> 6], (bits & 63).astype(np.uint64)
            is_set = (words >> within) & np.uint64(1) == 1
            rank = self.ranks[bits >> 6] + np.bitwise_count(words & ((np.uint64(1) << within) - np.uint64(1)))
            found[open_keys[is_set]] = rank[is_set]
        return found


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _hash(number: int) -> Column:
    return F.xxhash64(F.lit(number), F.col("doc_id").isNull(), "doc_id", "copy")


def _with_hashes(keys: DataFrame, parts: int) -> DataFrame:
    hashed = keys.withColumns({"_first": _hash(1), "_second": _hash(2)})
    return hashed.withColumn("part", F.pmod(F.xxhash64("_first"), F.lit(parts)).cast("int"))


def _unsigned(values: pd.Series | pa.Array) -> np.ndarray:
    return np.asarray(values, np.int64).view(np.uint64)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, control_ids: bool = False) -> DataFrame:
    """Writes the shards; one row per document with its shard, number of ids and place in the shard."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    width = 2 if encoder(tokenizer, control_ids).tokenizer.get_vocab_size() <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.bin"
        encode, at, last, copy, out = encoder(tokenizer, control_ids).encode, 0, object(), 0, None
        for batch in batches:
            if out is None:
                system, place = _open(path)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(place, buffer_size=1 << 20)
            keys, rows = batch.column(0).to_pylist(), []
            for key, ids in zip(keys, encode(value.as_py() for value in batch.column(1))):
                out.write(np.append(ids, np.uint32(end_id)).astype(f"<u{width}").tobytes())
                copy = copy + 1 if key == last else 0
                rows.append((copy, at, len(ids) + 1))
                at, last = at + len(ids) + 1, key
            copies, offsets, counts = (pa.array(c, pa.int64()) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 3
            same = [pa.array([value] * len(keys), t) for value, t in ((shard, pa.int32()), (path, pa.string()), (width, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), copies, offsets, counts, *same], ["doc_id", "copy", "offset", "n_tokens", "shard", "path", "width"])
        if out is not None:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    return ordered.mapInArrow(write, f"doc_id {kind}, copy long, offset long, n_tokens long, shard int, path string, width int")


def write_store(docs: DataFrame, tokenizer: str, end_id: int, control_ids: bool = False) -> TokenStore:
    """Encodes (doc_id, text) rows, writes the shards in key order and builds the index.

    With ``control_ids``, control strings in a text have their control ids.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "tokens")
    entries = stored(write_shards(docs, folder, tokenizer, end_id, control_ids), "entries")
    totals = entries.groupBy("shard", "path", "width").agg(F.sum("n_tokens").alias("shard_tokens"))  # one row per shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored(totals.withColumn("base", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0))), "shards")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-entries.count() // KEYS_PER_PART))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        first, second = _unsigned(part["_first"]), _unsigned(part["_second"])
        perfect = PerfectHash.build(first, second)
        order = np.argsort(perfect.slots(first, second))
        data = io.BytesIO()
        np.savez(
            data, words=perfect.words, levels=perfect.levels, fingerprints=(second >> np.uint64(32)).astype(np.uint32)[order],
            **{name: part[name].to_numpy()[order] for name in ("shard", "offset", "n_tokens")},
        )
        path = f"{folder}/{uuid.uuid4().hex}.index"
        system, place = _open(path)
        with system.open_output_stream(place) as out:
            out.write(data.getvalue())
        return pd.DataFrame({"part": [part["part"].iloc[0]], "index_path": [path]})

    hashed = _with_hashes(entries, parts).select("part", "_first", "_second", "shard", "offset", "n_tokens")
    index = stored(hashed.groupBy("part").applyInPandas(build, "part int, index_path string"), "index")
    return TokenStore(shards, index, parts)


def locate(store: TokenStore, keys: DataFrame) -> DataFrame:
    """The shard, place and length of each known key of (doc_id, copy)."""
    kind = keys.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, index, perfect = None, None, None
        for batch in batches:
            paths = np.asarray(batch.column("index_path").to_pandas())
            cuts = [0, *(np.flatnonzero(paths[1:] != paths[:-1]) + 1).tolist(), len(paths)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                if paths[start] != path:
                    path = paths[start]
                    system, place = _open(path)
                    with system.open_input_file(place) as file:
                        index = dict(np.load(io.BytesIO(file.read())))
                    perfect = PerfectHash(index["words"], index["levels"])
                rows = batch.slice(start, end - start)
                first, second = _unsigned(rows.column("_first")), _unsigned(rows.column("_second"))
                slots = perfect.slots(first, second)
                known = (slots >= 0) & (index["fingerprints"][slots] == (second >> np.uint64(32)).astype(np.uint32))
                rows, slots = rows.filter(pa.array(known)), slots[known]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("copy"), *(pa.array(index[name][slots]) for name in ("shard", "offset", "n_tokens"))],
                    ["doc_id", "copy", "shard", "offset", "n_tokens"],
                )

    placed = _with_hashes(keys.select("doc_id", F.col("copy").cast("long").alias("copy")), store.parts)
    placed = placed.join(small_or_shuffled(store.index), "part").repartition("part").sortWithinPartitions("part")
    columns = placed.select("doc_id", "copy", "_first", "_second", "index_path")
    return columns.mapInArrow(search, f"doc_id {kind}, copy long, shard int, offset long, n_tokens long")


def read_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """The ids of each known key of (doc_id, copy), read from the shards.

    ``start`` counts the ids of all documents before it, and ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    kind = keys.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            found = []
            columns = (batch.column(name).to_pylist() for name in ("path", "offset", "n_tokens", "width"))
            for wanted, offset, count, width in zip(*columns):
                if wanted != path:
                    if file is not None:
                        file.close()
                    path = wanted
                    system, place = _open(path)
                    file = system.open_input_file(place)
                raw = file.read_at(count * width, offset * width)
                found.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
            kept = [batch.column(name) for name in ("doc_id", "copy", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.binary())], ["doc_id", "copy", "start", "n_tokens", "ids"])
        if file is not None:
            file.close()

    places = locate(store, keys).join(small_or_shuffled(store.shards), "shard")
    places = places.repartition("shard").sortWithinPartitions("shard", "offset")
    columns = places.select("doc_id", "copy", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "path", "offset", "width")
    return columns.mapInArrow(read, f"doc_id {kind}, copy long, start long, n_tokens long, ids binary")
