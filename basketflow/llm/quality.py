"""Quality rules: repetition and length limits, then a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed character trigrams: one counted
on documents that people marked as good, one on the whole corpus. A document's
score is the mean log ratio of its trigrams, so long and short texts compare.
Trigrams that no trusted text holds count against a document at least as much as
``UNSEEN_SCORE`` says, however rare they are and however few texts are trusted.
Every document meets the same threshold; nothing is drawn at random.

Null and empty texts have no words and fail the length rule. Without trusted
documents every score is 0 and the rules alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import small_or_shuffled
from basketflow.llm.text_arrays import IS_SPACE, byte_rows, window_hashes, word_hashes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16
MIN_SCORE = -0.35
UNSEEN_SCORE = -1.8
FLUSH_BYTES = 1 << 20

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """The hashed bucket of every three consecutive bytes."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    code = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of REPEAT_WINDOW words found twice or more."""
    windows = window_hashes(words, REPEAT_WINDOW)
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + REPEAT_WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def _repeated_lines(data: np.ndarray) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.tobytes().split(b"\n") if line.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _text_counts(data: np.ndarray) -> tuple[int, int, int, int, int]:
    words = word_hashes(data)
    inside = data[~IS_SPACE[data]]
    return (
        len(words), int(((inside & 0xC0) != 0x80).sum()), int(_IS_SYMBOL[data].sum()),
        _repeated_lines(data), _repeated_words(words),
    )


def trigram_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Occurrences of each trigram bucket in all of ``docs`` and in those marked ``quality = 1``."""
    trusted = labels.filter("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_good")).distinct()
    marked = docs.select("doc_id", "text").join(small_or_shuffled(trusted), F.col("doc_id") == F.col("_good"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        waiting: tuple[list, list] = ([], [])

        def add() -> None:
            for k, found in enumerate(waiting):
                if found:
                    total[k] += np.bincount(np.concatenate(found), minlength=BUCKETS)
                    found.clear()

        for batch in batches:
            size = 0
            for data, good in zip(byte_rows(batch.column(0)), batch.column(1).to_pylist()):
                waiting[bool(good)].append(trigram_buckets(data))
                size += len(data)
                if size > FLUSH_BYTES:
                    add()
                    size = 0
            add()
        total[0] += total[1]
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], ["bucket", "n_all", "n_good"])

    parts = marked.select("text", F.col("_good").isNotNull().alias("good")).mapInArrow(count, "bucket long, n_all long, n_good long")
    return parts.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_good").alias("n_good"))


def fit_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log likelihood ratio of each trigram bucket, trusted text against the corpus (BUCKETS numbers)."""
    counts = np.zeros((2, BUCKETS))
    for row in trigram_counts(docs, labels).collect():  # one row per bucket at most
        counts[:, row["bucket"]] = row["n_good"], row["n_all"]
    if not counts[0].sum():
        return np.zeros(BUCKETS, np.float32)
    good, everything = counts
    expected = everything * (good.sum() / everything.sum())
    ratio = np.log((good + 1) / (expected + 1))  # near 0 for buckets that are rare in both
    return np.where(good == 0, np.minimum(ratio, UNSEEN_SCORE), ratio).astype(np.float32)


def measure(text: Column, weights: np.ndarray) -> Column:
    """A struct of the counts behind the rules and the mean log ratio of the text."""

    @F.arrow_udf(_RESULT)
    def measured(texts: pa.Array) -> pa.Array:
        rows = []
        for data in byte_rows(texts):
            buckets = trigram_buckets(data)
            rows.append((*_text_counts(data), float(weights[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0))
        columns = list(zip(*rows)) or [()] * 6
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
        kinds = [pa.int64()] * 5 + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measured(text)


def base_failed(measures: Column) -> Column:
    """True for texts that are too short or repeat themselves too much."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"])


def kept(measures: Column, min_score: float = MIN_SCORE) -> Column:
    """True for texts that pass the rules and are no less like trusted text than ``min_score`` allows."""
    return ~base_failed(measures) & (measures["score"] >= min_score)
