"""N-best segmentation of texts into the pieces of a SentencePiece model.

The possible segmentations of a text form a lattice. A forward Viterbi pass finds
the best score up to each position. A search from the end then expands partial
paths by A*: the forward score is exactly what the rest of a path can still gain,
so complete paths appear in order of their score and no path is expanded in vain.

No piece crosses from a word into the white space after it, so the lattice of a
text is a chain of one lattice per word. Words are searched once each, and the
alternatives of a text are put together from those of its words.

Unigram models bring log probabilities. Byte-pair models only rank their pieces;
by Zipf's law the log probability of a piece is taken as minus the log of its
rank. Characters without a piece become byte pieces. Null and empty texts have no
pieces and score 0. Equal scores keep the order in which the search finds them.

New words are collected over many texts. Their pieces are found by 64-bit hashes, and
the forward pass moves through all of them at once, one character at a time.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketflow.llm.worker_memory import keep

SPACE = chr(0x2581)
N_BEST = 4
REMEMBERED = 400_000
#: Texts are collected up to so many characters before their new words are searched, and words likewise.
GROUP_CHARS = 1 << 20
SEARCH_CHARS = 1 << 18
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BYTE = re.compile("<0x([0-9A-F]{2})>")

_STEP = 0x9E3779B97F4A7C15
_SLOT_BITS = 20

#: The ids of a word's best segmentation, its score, and what the second best loses against it.
Word = tuple[bytes, float, float]

_RESULT = (
    "ids binary, n_pieces long, score double, "
    "alternatives array<struct<score: double, edits: array<struct<start: long, removed: long, ids: binary>>>>"
)


def _groups(values: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Lists of values with about ``chars`` characters."""
    group: list[str] = []
    size = 0
    for value in values:
        group.append(value)
        size += len(value)
        if size >= chars:
            yield group
            group, size = [], 0
    yield group


def _best_totals(nodes: int, source: np.ndarray, target: np.ndarray, step: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best score of a path to each node, and the arc that it ends with; the first one if several are equal.

    ``step`` is the distance of an arc's target from where the paths of its lattice begin.
    """
    order = np.lexsort((target, step))
    source, target, score = source[order], target[order], score[order]
    first = np.flatnonzero(np.diff(target, prepend=-1))  # arcs with one target lie together
    counts = np.diff(first, append=len(target))
    totals, last = np.zeros(nodes), np.full(nodes, -1)
    bounds = np.searchsorted(step[order[first]], np.arange(1, step.max() + 2)).tolist()
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if begin == end:
            continue
        arcs = slice(first[begin], first[end - 1] + counts[end - 1])
        found = totals[source[arcs]] + score[arcs]
        best = np.maximum.reduceat(found, first[begin:end] - arcs.start)
        totals[target[first[begin:end]]] = best
        hits = np.flatnonzero(found == np.repeat(best, counts[begin:end]))[::-1] + arcs.start
        last[target[hits]] = order[hits]
    return totals, last


class PieceModel:
    """Pieces and scores of a model file, and the words segmented so far."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.text = [b""] * size
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes = [0] * 256
        usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        scores = {i: model.get_score(i) for i in usual}
        ranked = all(score == int(score) for score in scores.values())
        for i in usual:
            piece = model.id_to_piece(i)
            self.pieces[piece] = i, -math.log(2 - scores[i]) if ranked else scores[i]
            self.text[i] = piece.replace(SPACE, " ").encode()
        for i in range(size):
            if model.is_byte(i):
                value = int(_BYTE.fullmatch(model.id_to_piece(i))[1], 16)
                self.bytes[value], self.text[i] = i, bytes([value])
        self.byte_score = min(score for _, score in self.pieces.values()) - 10
        self.longest = max(map(len, self.pieces))
        self.scores = np.zeros(size)
        hashes = []
        for piece, (number, score) in self.pieces.items():
            self.scores[number] = score
            value = 0
            for letter in piece:
                value = (value + ord(letter)) * _STEP % 2**64
            hashes.append((value, number))
        self.hashes, self.numbers = np.array(sorted(hashes), np.uint64).T.copy()
        self.numbers = self.numbers.astype(np.int64)
        self.slots = np.zeros(1 << _SLOT_BITS, bool)  # most strings that are no piece are told by these alone
        self.slots[self.hashes >> np.uint64(64 - _SLOT_BITS)] = True
        self.known: dict[str, Word] = {}

    def _arcs(self, word: str) -> list[tuple[int, int, float, tuple[int, ...]]]:
        """The pieces of one word's lattice as (start, end, score, ids), ordered by start."""
        arcs, find = [], self.pieces.get
        for start, letter in enumerate(word):
            for end in range(start + 1, min(start + self.longest, len(word)) + 1):
                if piece := find(word[start:end]):
                    arcs.append((start, end, piece[1], (piece[0],)))
            if letter not in self.pieces:
                raw = letter.replace(SPACE, " ").encode()
                arcs.append((start, start + 1, self.byte_score * len(raw), tuple(self.bytes[b] for b in raw)))
        return arcs

    def _find(self, text: str, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces in a text as (start, length, id). ``stops`` has, by character, the end that no piece may cross."""
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        start, hashes = np.arange(len(letters)), np.zeros(len(letters), np.uint64)
        found = []
        for length in range(1, self.longest + 1):
            inside = start + length <= stops[start]
            start, hashes = start[inside], hashes[inside]
            hashes = (hashes + letters[start + length - 1]) * np.uint64(_STEP)
            likely = np.flatnonzero(self.slots[hashes >> np.uint64(64 - _SLOT_BITS)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
            equal = self.hashes[place] == hashes[likely]
            found.append((start[likely[equal]], np.full(np.count_nonzero(equal), length), self.numbers[place[equal]]))
        starts, lengths, numbers = map(np.concatenate, zip(*found))
        return starts, lengths, numbers

    def _search(self, words: list[str]) -> dict[str, Word]:
        """The best segmentations of words that are not empty.

        The lattices lie one after another. Each has a node before every character and one at its end.
        """
        text = "".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes) - sizes
        word_of = np.repeat(np.arange(len(words)), sizes)  # by character

        starts, lengths, numbers = self._find(text, np.repeat(begins + sizes, sizes))
        ends = starts + lengths - 1
        bare = np.ones(len(text), bool)
        bare[ends[lengths == 1]] = False
        bare = np.flatnonzero(bare)  # characters without a piece
        raw = [text[k].replace(SPACE, " ").encode() for k in bare.tolist()]
        raw_sizes = np.fromiter(map(len, raw), np.int64, len(raw))

        ends, lengths = np.concatenate((ends, bare)), np.concatenate((lengths, np.ones(len(bare), np.int64)))
        numbers = np.concatenate((numbers, -1 - np.arange(len(bare))))  # negative: a place in raw
        scores = np.concatenate((self.scores[numbers[: len(numbers) - len(bare)]], self.byte_score * raw_sizes))
        order = np.lexsort((-lengths, ends))
        ends, lengths, numbers, scores = ends[order], lengths[order], numbers[order], scores[order]
        word = word_of[ends]
        target = ends + 1 + word
        source = target - lengths
        head, tail = begins + np.arange(len(words)), begins + np.arange(len(words)) + sizes

        nodes = len(text) + len(words)
        forward, last = _best_totals(nodes, source, target, target - head[word], scores)
        backward, _ = _best_totals(nodes, target, source, tail[word] - source, scores)
        chosen = np.zeros(len(ends), bool)
        at, stop = tail, head
        while len(at):
            arcs = last[at]
            chosen[arcs] = True
            at = source[arcs]
            at, stop = at[at > stop], stop[at > stop]
        through = np.where(chosen, -np.inf, forward[source] + scores + backward[target])
        best = forward[tail]
        losses = best - np.maximum.reduceat(through, np.searchsorted(word, np.arange(len(words))))

        path, owner = numbers[chosen], word[chosen]
        spelled = path < 0
        counts = np.ones(len(path), np.int64)
        counts[spelled] = raw_sizes[-1 - path[spelled]]
        letters = b"".join([raw[-1 - number] for number in path[spelled].tolist()])
        path, owner = np.repeat(path, counts), np.repeat(owner, counts)
        path[path < 0] = np.array(self.bytes)[np.frombuffer(letters, np.uint8)]
        ids = path.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        return {name: (ids[a:b], score, loss) for name, a, b, score, loss in zip(words, cuts[:-1], cuts[1:], best.tolist(), losses.tolist())}

    def best_paths(self, word: str, count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``count`` best segmentations of a word, best first."""
        ending: list[list] = [[] for _ in range(len(word) + 1)]
        forward = [0.0] + [-math.inf] * len(word)
        for arc in self._arcs(word):
            ending[arc[1]].append(arc)
            forward[arc[1]] = max(forward[arc[1]], forward[arc[0]] + arc[2])
        order, paths = 0, []
        visits = [0] * len(ending)
        queue = [(-forward[-1], 0, len(word), 0.0, ())]
        while queue and len(paths) < count:
            total, _, end, gained, ids = heapq.heappop(queue)
            visits[end] += 1
            if visits[end] > count:  # ``count`` paths through here are at least as good
                continue
            if end == 0:
                found: list[int] = []
                while ids:  # linked from the first piece to the last
                    piece, ids = ids
                    found += piece
                paths.append((-total, tuple(found)))
                continue
            for start, _, score, piece in ending[end]:
                order += 1
                heapq.heappush(queue, (-(gained + score + forward[start]), order, start, gained + score, (piece, ids)))
        return paths

    def _words(self, names: set[str]) -> dict[str, Word]:
        """The words' segmentations. New ones are remembered while there is room; frequent ones come early."""
        words = {name: self.known[name] for name in names if name in self.known}
        learned: dict[str, Word] = {}
        for group in _groups((name for name in names if name not in words), SEARCH_CHARS):
            if group:
                learned |= self._search(group)
        if len(self.known) < REMEMBERED:
            self.known |= learned
        return words | learned

    def segment(self, texts: Iterable[str], count: int) -> Iterator[dict[str, object]]:
        """The best segmentation of each text, and the next ones as edits of it."""
        for group in _groups(texts, GROUP_CHARS):
            names = [_WORD.findall(text.replace(" ", SPACE)) for text in group]
            words = self._words(set().union(*names))
            for row in names:
                yield self._join(row, list(map(words.__getitem__, row)), count)

    def _join(self, names: list[str], words: list[Word], count: int) -> dict[str, object]:
        parts, scores, losses = zip(*words) if words else ((), (), ())
        score, losses = math.fsum(scores), np.array(losses)
        # The count - 1 next segmentations only change words whose second choice costs least.
        doubtful = np.argsort(losses, kind="stable")[: count - 1] if len(words) < 4 * count else np.argpartition(losses, count - 1)[: count - 1]
        choices: list[tuple[float, tuple]] = [(0.0, ())]
        for k in sorted(doubtful.tolist()):
            if losses[k] < math.inf:
                (best, _), *others = self.best_paths(names[k], count)
                longer = [(loss + best - other, (*edits, (k, ids))) for loss, edits in choices for other, ids in others]
                choices = heapq.nsmallest(count, choices + longer, key=lambda choice: choice[0])
        ends = np.cumsum(list(map(len, parts))) // 4

        def edit(k: int, ids: tuple[int, ...]) -> dict[str, object]:
            size = len(parts[k]) // 4
            return {"start": int(ends[k]) - size, "removed": size, "ids": np.array(ids, "<u4").tobytes()}

        alternatives = [{"score": score - loss, "edits": [edit(*change) for change in edits]} for loss, edits in choices[1:]]
        ids = b"".join(parts)
        return {"ids": ids, "n_pieces": len(ids) // 4, "score": score, "alternatives": alternatives}

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def piece_model(path: str) -> PieceModel:
    """The model of a file, kept while a Python worker needs no other large object."""
    return keep(("pieces", path), lambda: PieceModel(path))


def apply_edits(ids: bytes, edits: list[dict[str, object]]) -> bytes:
    """The segmentation that an alternative stands for, given the best one."""
    parts, at = [], 0
    for edit in edits:
        parts += [ids[4 * at : 4 * edit["start"]], edit["ids"]]
        at = edit["start"] + edit["removed"]
    return b"".join([*parts, ids[4 * at :]])


def encode(text: Column, path: str, n_best: int = N_BEST) -> Column:
    """A struct of the best segmentation (little-endian unsigned 32-bit ids), its score and the next best ones."""

    @F.arrow_udf(_RESULT)
    def encoded(texts: pa.Array) -> pa.Array:
        model = piece_model(path)
        edit = pa.struct([("start", pa.int64()), ("removed", pa.int64()), ("ids", pa.binary())])
        kind = pa.struct([
            ("ids", pa.binary()), ("n_pieces", pa.int64()), ("score", pa.float64()),
            ("alternatives", pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))]))),
        ])
        return pa.array(list(model.segment((text.as_py() or "" for text in texts), n_best)), kind)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The text of a segmentation."""

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        model = piece_model(path)
        return pa.array([None if value.as_py() is None else model.decode(value.as_py()) for value in values], pa.string())

    return decoded(ids)
