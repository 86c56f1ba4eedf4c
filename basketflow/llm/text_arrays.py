"""Vectorised access to the words of texts that Arrow hands to a task.

Words are maximal runs of characters other than ASCII white space (space and
U+0009 to U+000D). Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketflow.llm.worker_memory import release

SLICE_BYTES = 1 << 16
SLICE_TEXTS = 256

_random = np.random.default_rng(20240501)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def byte_rows(texts: pa.Array, lower: bool = False) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, in lower case if asked; a null text counts as empty.

    Texts are converted a few at a time. Operators that read texts this way need no tokenizer.
    """
    release()
    for first in range(0, len(texts), SLICE_TEXTS):
        part = pc.fill_null(texts.slice(first, SLICE_TEXTS).cast(pa.large_string()), "")
        part = pc.utf8_lower(part) if lower else part
        _, offsets, data = part.buffers()
        ends = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        for start, end in zip(ends[:-1], ends[1:]):
            yield values[start:end]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < length:
        size = max(2 * SLICE_BYTES, length)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def _slices(data: np.ndarray) -> Iterator[np.ndarray]:
    """Pieces of about SLICE_BYTES that end between words, so that a long text needs little memory."""
    start = 0
    while len(data) - start > 2 * SLICE_BYTES:
        end = start + SLICE_BYTES
        while end < len(data):
            spaces = np.flatnonzero(IS_SPACE[data[end : end + SLICE_BYTES]])
            if len(spaces):
                end += int(spaces[0])
                break
            end = min(end + SLICE_BYTES, len(data))
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of the text, in order."""
    found = []
    for piece in _slices(data):
        outside = np.ones(len(piece) + 2, bool)
        outside[1:-1] = IS_SPACE[piece]
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        if not len(edges):
            continue
        up, down = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * up[: len(piece)], out=sums[1:])
        starts = edges[::2]
        found.append(mix((sums[edges[1::2]] - sums[starts]) * down[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = (total + words[k : k + count]) * _STEP
    return mix(total)
