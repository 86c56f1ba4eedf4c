"""Packs documents into sequences of at most a fixed number of tokens.

Documents are dealt into random groups, and each group is packed on its own by
first-fit decreasing: the largest piece first, each into the first sequence with
room. A tournament tree over the free room finds that sequence in logarithmic
time. Documents longer than a sequence are cut into full sequences and a rest.

Null and empty texts hold only the end id. Repeated rows are packed as often as
they occur. Group membership follows a hash of the row, so a task that runs again
packs the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.token_ids import encoder

MAX_TOKENS = 4096
#: A group is packed when it holds so many tokens; it bounds a task's memory.
GROUP_TOKENS = 1 << 21
SEED = 17
_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


class FreeRoom:
    """Tournament tree: each node holds the most free room of the sequences below it."""

    def __init__(self, sequences: int, room: int) -> None:
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """The first sequence with room for ``size``, whose room shrinks by it."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, room: int) -> np.ndarray:
    """The sequence number of each piece; every size is between 1 and ``room``."""
    tree = FreeRoom(len(sizes), room)
    placed = np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        placed[piece] = tree.take(int(sizes[piece]))
    return placed


def pack_group(lengths: list[int], room: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces of the documents as (document, start, length, sequence, offset), and the number of sequences."""
    pieces = [(doc, start, min(room, n - start)) for doc, n in enumerate(lengths) for start in range(0, n, room)]
    sequence = first_fit_decreasing(np.array([p[2] for p in pieces], np.int64), room)
    filled: dict[int, int] = {}
    packed = []
    for k in np.argsort(sequence, kind="stable").tolist():
        doc, start, length = pieces[k]
        number = int(sequence[k])
        packed.append((doc, start, length, number, filled.get(number, 0)))
        filled[number] = filled.get(number, 0) + length
    return packed, len(filled)


def pack(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = MAX_TOKENS, control_ids: bool = False) -> DataFrame:
    """One row per piece of a document of (doc_id, text).

    ``start`` counts the document's ids before the piece, ``offset`` those of the
    sequence, and ``ids`` holds the piece as little-endian unsigned 32-bit numbers.
    With ``control_ids``, control strings in a text have their control ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def pack_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, control_ids).encode
        next_id = TaskContext.get().partitionId() << 33
        names: list = []
        documents: list[np.ndarray] = []
        id_type = None

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            packed, sequences = pack_group([len(ids) for ids in documents], max_tokens)
            columns = [
                pa.array([names[p[0]] for p in packed], id_type), pa.array([p[1] for p in packed], pa.int64()),
                pa.array([p[2] for p in packed], pa.int64()), pa.array([len(documents[p[0]]) for p in packed], pa.int64()),
                pa.array([next_id + p[3] for p in packed], pa.int64()), pa.array([p[4] for p in packed], pa.int64()),
                pa.array([documents[p[0]][p[1] : p[1] + p[2]].tobytes() for p in packed], pa.binary()),
            ]
            next_id += sequences
            names.clear()
            documents.clear()
            return pa.RecordBatch.from_arrays(columns, _NAMES)

        held = 0
        for batch in batches:
            id_type = batch.column(0).type
            for name, ids in zip(batch.column(0).to_pylist(), encode(value.as_py() for value in batch.column(1))):
                names.append(name)
                documents.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
                if held >= GROUP_TOKENS:
                    yield flush()
                    held = 0
        if documents:
            yield flush()

    luck = F.xxhash64(F.lit(SEED), "doc_id", "text")
    dealt = docs.select("doc_id", "text", luck.alias("_luck")).repartition("_luck").sortWithinPartitions("_luck", "doc_id")
    return dealt.select("doc_id", "text").mapInArrow(pack_tasks, schema)
