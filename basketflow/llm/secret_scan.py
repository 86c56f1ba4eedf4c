"""Secret scans: fixed patterns first, then random-looking strings by two character Markov models.

One model is trained on strings known to be random (keys, tokens, digests), the
other on ordinary words and identifiers. A long string without white space is a
secret if the random model explains its characters better by a margin per
character (the log-likelihood ratio). If it does not, its parts between
separators are judged on their own, so a long name does not hide a key behind it.

Offsets count code points and their ends are exclusive. Null and empty texts
have no spans. Without labelled random strings the random model is uniform.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of the pattern kinds in the order that breaks ties between spans with one start.
BASE_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
MIN_LENGTH = 16
#: Log-likelihood ratio per character from which a string counts as random.
MIN_RATIO = 0.6
#: Strings are split at these, one after the other, until a part looks random.
SEPARATORS = "=/_-+"
SAMPLE_DOCUMENTS = 4_000
PLACEHOLDER = "<SECRET>"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_STATES = len(ALPHABET) + 1  # state 0 stands before the first character
_CODE = np.zeros(128, np.int64)
_CODE[list(ALPHABET.encode())] = np.arange(1, _STATES)

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]+")
_LONG_WORD = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the fixed patterns as (start, end, kind), ordered by start and kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(start, end, BASE_KINDS[kind]) for start, kind, end in sorted(found)]


def _values(text: str) -> list[str]:
    """The secret strings themselves, without the name they are assigned to."""
    return [m[2] for m in _ASSIGN.finditer(text) if len(m[2]) >= 8] + [m[0] for m in _ACCESS.finditer(text) if len(m[0]) >= 16]


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings with a label, from about ``documents`` rows: pattern matches are random, other words are not."""
    share = min(1.0, documents / max(docs.count(), 1))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                secrets = _values(text)
                words = set(_WORD.findall(text)).difference(secrets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*secrets, *words], pa.string()), pa.array([True] * len(secrets) + [False] * len(words), pa.bool_())],
                    ["value", "is_random"],
                )

    luck = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    return docs.select("text").filter(F.col("text").isNotNull() & (luck < share)).mapInArrow(label, "value string, is_random boolean")


def _transitions(value: str) -> np.ndarray:
    """The table index of each character after the one before it; white space leads back to state 0."""
    codes = _CODE[np.frombuffer(value.encode("ascii", "replace"), np.uint8) & 127]
    return np.concatenate(([0], codes[:-1])) * _STATES + codes


def fit(strings: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character after each other one, random against ordinary (a fixed-size table)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _STATES * _STATES), np.int64)
        for batch in batches:
            values, is_random = batch.column(0).fill_null(""), batch.column(1).fill_null(False)
            for label, chosen in enumerate((pc.invert(is_random), is_random)):
                pairs = _transitions(" ".join(values.filter(chosen).to_pylist()))
                total[label] += np.bincount(pairs[pairs % _STATES > 0], minlength=_STATES * _STATES)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], ["pair", "ordinary", "random"])

    counts = np.zeros((2, _STATES * _STATES))
    parts = strings.select("value", "is_random").mapInArrow(count, "pair long, ordinary long, random long")
    for row in parts.groupBy("pair").agg(F.sum("ordinary").alias("ordinary"), F.sum("random").alias("random")).collect():
        counts[:, row["pair"]] += row["ordinary"], row["random"]
    counts = counts.reshape(2, _STATES, _STATES)[:, :, 1:]
    usual = counts[0].sum(axis=0) + 0.5
    counts[0] += len(ALPHABET) * usual / usual.sum()  # after rare characters, ordinary ones follow as often as anywhere
    counts[1] += 5.0  # few random strings are known, so their model leans to uniform
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    table = np.zeros((_STATES, _STATES))
    table[:, 1:] = random - ordinary
    return table.ravel()


def _random_parts(word: str, start: int, ratios: np.ndarray, min_ratio: float, separators: str = SEPARATORS) -> Iterator[tuple[int, int, str]]:
    """The word if it looks random, otherwise its parts that do."""
    if len(word) < MIN_LENGTH:
        return
    if ratios[_transitions(word)].mean() >= min_ratio:
        yield start, start + len(word), RANDOM_KIND
    elif separators:
        for part in word.split(separators[0]):
            yield from _random_parts(part, start, ratios, min_ratio, separators[1:])
            start += len(part) + 1


def _without(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with spaces in place of the spans, which are ordered by start."""
    parts, at = [], 0
    for start, end, _ in spans:
        if end > at:
            parts += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*parts, text[at:]])


def find_spans(text: str, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> list[tuple[int, int, str]]:
    """Pattern matches and random-looking strings outside them; as (start, end, kind) by start."""
    spans = base_spans(text)
    for word in _LONG_WORD.finditer(_without(text, spans)):
        spans += _random_parts(word[0], word.start(), ratios, min_ratio)
    order = {kind: k for k, kind in enumerate((*BASE_KINDS, RANDOM_KIND))}
    return sorted(spans, key=lambda span: (span[0], order[span[2]]))


def scan(text: Column, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> Column:
    """The spans of the secrets in a text, as an array of (kind, start, end)."""

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = [find_spans(value.as_py() or "", ratios, min_ratio) for value in texts]
        flat = list(chain.from_iterable(rows))
        fields = pa.StructArray.from_arrays(
            [pa.array([s[2] for s in flat], pa.string()), pa.array([s[0] for s in flat], pa.int64()), pa.array([s[1] for s in flat], pa.int64())],
            ["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), fields)

    return scanned(text)


def redact(text: Column, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> Column:
    """The text with every secret replaced by PLACEHOLDER; null stays null."""

    def cleaned(value: str | None) -> str | None:
        spans = find_spans(value, ratios, min_ratio) if value else []
        if not spans:
            return value
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [value[at:start], PLACEHOLDER]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([cleaned(value.as_py()) for value in texts], pa.string())

    return redacted(text)
