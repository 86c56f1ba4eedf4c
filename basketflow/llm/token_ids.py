"""Token ids of whole texts by a tokenizer file, with the ids of frequent words remembered."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

from basketflow.llm.worker_memory import keep

#: White space as the tokenizers' split patterns see it, by code point.
_SPACE_POINTS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACES = "".join(map(chr, _SPACE_POINTS))
#: A word with the white space before it; a mark after letters starts a piece of its own.
#: No token of the supported vocabularies crosses the end of such a piece. The dotted
#: capital I is left out: in lower case it ends in a combining mark, which joins other marks.
_PIECE = re.compile(rf"[{_SPACES}]*+[^\W\d_\u0130]++(?=[.,;:!?#*$%&|<>])|[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
REMEMBERED = 600_000
CHUNK_CHARS = 1 << 18


class WordEncoder:
    """Encodes texts piece by piece.

    A piece's ids do not depend on its neighbours, because the tokenizers split
    texts there before they merge characters. So equal pieces are encoded once.
    Control strings such as ``<|endoftext|>`` are ordinary text, or have their
    control ids with ``control_ids``.
    """

    def __init__(self, path: str, control_ids: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not control_ids
        controls = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()] if control_ids else []
        longest_first = sorted(map(re.escape, controls), key=len, reverse=True)
        self.control = re.compile(f"({'|'.join(longest_first)})") if controls else None
        self.known: dict[str, bytes] = {}

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text in lists of bounded size. Control strings with an id of their own are cut out first."""
        for part in self.control.split(text) if self.control else (text,):
            yield from self._chunks(part)

    def _chunks(self, text: str) -> Iterator[list[str]]:
        if len(text) <= CHUNK_CHARS:
            yield _PIECE.findall(text)
            return
        chunk: list[str] = []
        size = 0
        for piece in _PIECE.finditer(text):
            chunk.append(piece[0])
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield chunk
                chunk, size = [], 0
        yield chunk

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Encodes new pieces and remembers them while there is room; frequent ones come early."""
        words = list(pieces)
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        learned = {piece: array("I", found.ids).tobytes() for piece, found in zip(words, encoded)}
        if len(self.known) < REMEMBERED:
            self.known.update(learned)
        return learned

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit numbers; none for null."""
        for text in texts:
            parts = []
            for pieces in self._parts(text or ""):
                found = list(map(self.known.get, pieces))
                if None in found:
                    learned = self._learn({piece for piece, ids in zip(pieces, found) if ids is None})
                    found = [learned[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
                parts += found
            yield np.frombuffer(b"".join(parts), "<u4")


def encoder(path: str, control_ids: bool = False) -> WordEncoder:
    """The encoder of a tokenizer file, kept while a Python worker needs no other large object."""
    return keep(("encoder", path, control_ids), lambda: WordEncoder(path, control_ids))
