"""Byte-level BPE as a finite-state transducer, and its inverse as a stream decoder.

Encoding relies on a property of merge tables: a series of tokens is the encoding of its text exactly if each pair of
neighbours is, taken alone, the encoding of its own text. Every prefix of a piece therefore has one last token, which is
the token that ends there and stays apart from the last token of what precedes it.

A state of the transducer is the longest end of the bytes read that begins some token. It says which tokens can end
here and how far back a later token can still begin, which bounds the lookahead: tokens are emitted once the last tokens
of all those places lead back to them. States, transitions and pairs of tokens are worked out when first needed.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: The pieces of a text that are encoded separately: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most transitions, pieces and pairs of tokens that are remembered; beyond that, they are worked out again.
MAX_MOVES = 1_000_000
MAX_PIECES = 600_000
MAX_PAIRS = 1_000_000
#: Bytes of a piece after which tokens are emitted.
WINDOW = 4096
#: Pieces longer than this aren't remembered.
LONG = 40
#: Rows of a batch whose tokens are in memory at the same time.
ROWS = 256


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and ids from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Pieces(dict[str, tuple[int, ...]]):
    """The tokens of pieces, which are encoded when first asked for."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.transducer.encode_piece(piece.encode("utf-8", "replace")))
        if len(piece) <= LONG:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"{len(missing)} single bytes have no token")
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.begins = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.split = regex.compile(PATTERN)
        self.pieces = Pieces(self)
        #: Whether two tokens stay apart when their text is encoded.
        self.pairs: dict[int, bool] = {}
        #: The bytes of each state, and the tokens that end there with their lengths.
        self.states: list[bytes] = [b""]
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.numbers: dict[bytes, int] = {}
        self.moves: dict[int, int] = {}

    def _merge(self, data: bytes) -> list[int]:
        """Plain BPE of a short string: merge the neighbours of lowest rank until none can be merged."""
        get, none = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (rank := min(pairs)) < none:
            at = pairs.index(rank)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = get(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = get(parts[at] + parts[at + 1], none)
        return [self.ranks[part] for part in parts]

    def _fits(self, left: int, right: int) -> bool:
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        fit = left < 0 or self._merge(self.tokens[left] + self.tokens[right]) == [left, right]
        self.pairs[left << 32 | right] = fit
        return fit

    def _move(self, state: int, byte: int) -> int:
        tail = self.states[state] + bytes([byte])
        while tail not in self.begins:
            tail = tail[1:]
        if (to := self.numbers.get(tail)) is None:
            to = self.numbers[tail] = len(self.states)
            self.states.append(tail)
            ends = (tail[n:] for n in range(len(tail)))
            self.ends.append([(self.ranks[end], len(end)) for end in ends if end in self.ranks])
        if len(self.moves) >= MAX_MOVES:
            self.moves.clear()
        self.moves[state << 8 | byte] = to
        return to

    def _settled(self, last: list[int], state: int) -> int:
        """The latest place that the encoding passes through, whatever follows."""
        places = set(range(len(last) - 1 - len(self.states[state]), len(last)))
        while len(places) > 1:
            place = max(places)
            places.remove(place)
            places.add(place - len(self.tokens[last[place]]))
        return places.pop()

    def _tokens_to(self, last: list[int], place: int) -> list[int]:
        ids = []
        while place:
            ids.append(last[place])
            place -= len(self.tokens[last[place]])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        ids: list[int] = []
        last = [-1]  # the last token of each prefix, from the latest settled place on
        state, moves, pairs, ends = 0, self.moves.get, self.pairs.get, self.ends
        for begin in range(0, len(data), WINDOW):
            if begin:
                place = self._settled(last, state)
                ids += self._tokens_to(last, place)
                del last[:place]
            for byte in data[begin : begin + WINDOW]:
                state = moves(state << 8 | byte) or self._move(state, byte)
                for token, length in ends[state]:
                    left = last[-length]
                    fit = pairs(left << 32 | token)
                    if fit or fit is None and self._fits(left, token):
                        last.append(token)
                        break
                else:
                    raise ValueError("the ranks aren't those of a merge table")
        return ids + self._tokens_to(last, len(last) - 1)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        found = (match[0] for match in self.split.finditer(text)) if len(text) > 1 << 20 else self.split.findall(text)
        return list(chain.from_iterable(map(self.pieces.__getitem__, found)))

    def decode(self, ids: Iterable[int], at_once: int = 4096) -> Iterator[str]:
        """The text of a stream of ids, in parts. A character whose bytes are spread over parts comes with the last one;
        bytes that are no UTF-8 come as U+FFFD."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        part: list[bytes] = []
        for i in ids:
            part.append(self.tokens[i])
            if len(part) == at_once:
                yield utf8.decode(b"".join(part))
                part.clear()
        yield utf8.decode(b"".join(part), True)


def encoded(docs: DataFrame, ranks: bytes, read_back: bool = False) -> DataFrame:
    """``docs`` (id, text) with ``ids``, the token ids of the whole text; a null text counts as empty.

    With ``read_back``, there is also ``decoded``, the text that the ids stand for.

    ``ranks`` is the content of the rank file, which the driver reads once and each Python worker compiles once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(shared)
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                ids = [transducer.encode(text or "") for text in part["text"].to_pylist()]
                out = {"id": part["id"], "ids": pa.array(ids, pa.list_(pa.int32()))}
                if read_back:
                    out["decoded"] = pa.array(["".join(transducer.decode(x)) for x in ids], pa.string())
                yield pa.record_batch(out)

    return docs.select("id", "text").mapInArrow(run, "id long, ids array<int>" + ", decoded string" * read_back)


_IN_WORKER: dict[int, Transducer] = {}


def _compiled(ranks: Broadcast[bytes]) -> Transducer:
    """The transducer of this Python worker, which keeps its states from task to task."""
    key = hash(ranks.value)
    if key not in _IN_WORKER:
        gc.disable()  # its tables hold no cycles, and each collection would go through all of them
        _IN_WORKER.clear()
        _IN_WORKER[key] = Transducer(read_ranks(ranks.value.splitlines()))
    return _IN_WORKER[key]


def decoded(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` (id, ids) with ``text``, read back by the stream decoder."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(shared)
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                texts = ["".join(transducer.decode(ids or ())) for ids in part["ids"].to_pylist()]
                yield part.append_column("text", pa.array(texts))

    return tokens.select("id", "ids").mapInArrow(run, "id long, ids array<int>, text string")
