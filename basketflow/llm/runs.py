"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a stretch whose words equal those one period before them and that no
neighbouring word extends; its period is the smallest one. Templates, looping
generators and broken exports leave such stretches in otherwise ordinary texts.

Runs are found from an enhanced suffix array of the words. Two copies of a word
sequence that touch make a square. If the words after both copies differ, their
suffixes lie in different parts of the interval whose common prefix is one copy, so
it is enough to look from every suffix outside the interval's largest part one copy
ahead and one copy back. Turning such a square to the left as far as it goes gives
the whole run.

Many texts share one suffix array: each text has word numbers of its own, so nothing
matches across texts. A null text counts as empty and has no runs. A very long text
is searched in one piece and takes about 100 bytes of memory a word. Repeated rows
get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_EXPONENT = 4
BATCH_WORDS = 1 << 18


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted suffixes, and ranks by their first 1, 2, 4, ... symbols; the last ranks are those of the order.

    Some symbols must occur only once each, the last one among them.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    slots = np.arange(size)
    new = np.append(True, ranked[1:] != ranked[:-1])
    members, rank, levels, width = order, np.empty(size, np.int32), [], 1
    while True:
        counts = np.diff(np.append(np.flatnonzero(new), len(slots)))
        rank = rank.copy()
        rank[members] = np.repeat(slots[new], counts)
        levels.append(rank)
        slots = slots[np.repeat(counts > 1, counts)]  # the others have their place
        if not len(slots):
            return order, levels
        members = order[slots]
        keys = rank[members].astype(np.int64) * size + rank[members + width]
        sorting = np.argsort(keys)
        members, keys = members[sorting], keys[sorting]
        order[slots] = members
        new = np.append(True, keys[1:] != keys[:-1])
        width *= 2


def common_prefix(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at two different positions share."""
    length = np.zeros(len(first), np.int64)
    for level in reversed(range(len(levels))):
        length += (levels[level][first + length] == levels[level][second + length]).astype(np.int64) << level
    return length


def _next_below(values: np.ndarray, at: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The first index after each of ``at`` whose value is below its limit; the last value is below all limits."""
    tables, width = [values], 1  # the minimum of 1, 2, 4, ... values from each index on
    while (tables[-1][at + 1] >= limits).any():
        table = tables[-1].copy()
        np.minimum(tables[-1][:-width], tables[-1][width:], out=table[:-width])
        tables.append(table)
        width *= 2
    found = at + 1
    for level in reversed(range(len(tables))):
        found = np.where(tables[level][found] >= limits, found + (1 << level), found)
    return found


def _small_parts(lcp: np.ndarray) -> tuple[np.ndarray, ...]:
    """All parts but the largest of every interval of suffixes with a common prefix.

    Returns the first and last suffix of the part, those of the interval, and the
    length of its prefix. ``lcp[k]`` belongs to the suffixes k - 1 and k.
    """
    cuts = np.flatnonzero(lcp > 0)
    depth = lcp[cuts]
    last = len(lcp) - 1
    part_end = _next_below(lcp, cuts, depth + 1) - 1
    right = _next_below(lcp, cuts, depth) - 1
    left = last - _next_below(lcp[::-1], last - cuts, depth)
    _, first, owner = np.unique(left * len(lcp) + right, return_index=True, return_inverse=True)
    starts = np.concatenate((cuts, left[first]))
    ends = np.concatenate((part_end, cuts[first] - 1))
    interval = np.concatenate((owner, owner[first]))
    order = np.lexsort((ends - starts, interval))
    small = order[np.append(interval[order][1:] == interval[order][:-1], False)] if len(order) else order
    of = first[interval[small]]
    return starts[small], ends[small], left[of], right[of], depth[of]


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """All runs that hold their period twice or more, as rows of (start, end, period) by start and end.

    The last symbol must occur only once.
    """
    order, levels = suffix_order(symbols)
    rank = levels[-1]
    lcp = np.zeros(len(symbols) + 1, np.int64)
    alike = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    lcp[alike + 1] = common_prefix(levels, order[alike], order[alike + 1])

    starts, ends, left, right, depth = _small_parts(lcp)
    sizes = ends - starts + 1
    part = np.repeat(np.arange(len(sizes)), sizes)
    suffix = order[np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[part]]
    period = depth[part]
    squares = []
    for other, begin in ((suffix + period, suffix), (suffix - period, suffix - period)):
        at = rank[np.maximum(other, 0)]
        inside = (other >= 0) & (at >= left[part]) & (at <= right[part]) & ((at < starts[part]) | (at > ends[part]))
        squares.append(np.stack((begin[inside], period[inside])))
    start, period = np.concatenate(squares, axis=1)
    end = start + 2 * period
    for level in reversed(range(len(levels))):  # turn to the left
        back = start - (1 << level)
        same = (back >= 0) & (levels[level][np.maximum(back, 0)] == levels[level][np.maximum(back, 0) + period])
        start = np.where(same, back, start)
    found = np.stack((start, end, period), axis=1)[np.lexsort((period, end, start))]
    if not len(found):
        return found
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))]  # multiples of a period give the same stretch


def _batches(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, for about BATCH_WORDS words at a time."""
    waiting, size = [], 0
    for text in texts:
        waiting.append((text.as_py() or "").encode().split())  # bytes split at ASCII white space only
        size += len(waiting[-1])
        if size >= BATCH_WORDS:
            yield waiting
            waiting, size = [], 0
    yield waiting


def _runs_of_texts(texts: list[list[bytes]], min_length: int, min_exponent: int) -> Iterator[np.ndarray]:
    """The long enough runs of each text, by start and end."""
    symbols, used = [], 0
    for words in texts:
        numbers: dict[bytes, int] = {}
        symbols.append(np.array([*(numbers.setdefault(word, len(numbers)) for word in words), len(numbers)], np.int64) + used)
        used += len(numbers) + 1
    runs = find_runs(np.concatenate(symbols))
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= min_length) & (length >= min_exponent * runs[:, 2])]
    offset = np.cumsum([0, *map(len, symbols)])
    bounds = np.searchsorted(runs[:, 0], offset)
    for k, begin in enumerate(offset[:-1]):
        yield runs[bounds[k] : bounds[k + 1]] - [begin, begin, 0]


def periodic_runs(text: Column, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> Column:
    """A struct of a text's runs and of the text with each run cut down to its first period.

    ``runs`` holds (start, length, period) in words, by start and period, for runs of
    at least ``min_length`` words and ``min_exponent`` periods (2 or more). The words
    of ``collapsed`` are joined by single spaces.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        collapsed, rows, counts = [], [], [0]
        for batch in _batches(texts):
            if not batch:
                continue
            for words, runs in zip(batch, _runs_of_texts(batch, min_length, min_exponent)):
                if len(runs):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    rows.append(runs[np.lexsort((runs[:, 2], runs[:, 0]))])
                collapsed.append(b" ".join(words).decode())
                counts.append(counts[-1] + len(runs))
        start, end, period = np.concatenate(rows).T if rows else np.zeros((3, 0), np.int64)
        fields = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(counts, pa.int32()), fields), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return found(text)
