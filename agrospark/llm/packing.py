"""Training sequences packed by vector bin packing, with limits on tokens, segments and loss-bearing tokens."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.llm.common import id_and_text
from agrospark.llm.pieces import PieceCache, in_groups

WAITING = 1024          # examples a task chooses from
IDS_PER_BATCH = 500_000
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, loss_tokens bigint, "
          "sequence_id bigint, offset bigint")


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Example(NamedTuple):
    """Token ids of an example; ``loss_before[i]`` counts the loss-bearing ones among the first i, None if all are."""

    doc_id: int | None
    ids: np.ndarray
    loss_before: np.ndarray | None = None

    def loss(self, start: int, end: int) -> int:
        return end - start if self.loss_before is None else int(self.loss_before[end] - self.loss_before[start])

    def longest_part(self, start: int, tokens: int, loss_tokens: int) -> int:
        """Length of the longest part from ``start`` on within both limits."""
        length = min(tokens, len(self.ids) - start)
        if self.loss_before is None:
            return min(length, loss_tokens)
        reach = np.searchsorted(self.loss_before, self.loss_before[start] + loss_tokens, "right") - 1
        return min(length, int(reach) - start)


class Piece(NamedTuple):
    example: Example
    start: int
    length: int


class Packer:
    """Fills one sequence after another from up to WAITING examples.

    The next example is the one that fits whole and has the largest dot product of its demands with the room
    left, both as shares of the limits. If none fits whole, the one with most tokens left is cut.
    """

    def __init__(self, limits: Limits):
        self._limits = limits
        self._examples: list[Example | None] = [None] * WAITING
        self._starts = [0] * WAITING
        # Tokens and loss-bearing tokens that each waiting example still has; a free place has none.
        self._left = np.zeros((2, WAITING))
        self._free = list(range(WAITING))

    def add(self, example: Example) -> Iterator[list[Piece]]:
        """Take an example; gives the sequences that had to be filled to make room for it."""
        while not self._free:
            yield from self._fill()
        place = self._free.pop()
        self._examples[place] = example
        self._set_start(place, 0)

    def finish(self) -> Iterator[list[Piece]]:
        """Sequences with all examples that still wait."""
        while len(self._free) < WAITING:
            yield from self._fill()

    def _set_start(self, place: int, start: int) -> None:
        example = self._examples[place]
        self._starts[place] = start
        self._left[:, place] = len(example.ids) - start, example.loss(start, len(example.ids))
        if start == len(example.ids):
            self._examples[place] = None
            self._free.append(place)

    def _fill(self) -> Iterator[list[Piece]]:
        most = np.array([self._limits.tokens, self._limits.loss_tokens])
        room, pieces = most.copy(), []
        while room[0] and len(pieces) < self._limits.segments:
            # Every example demands one segment, so segments limit the choice but never decide it.
            alike = (room / most / most) @ self._left
            alike[(self._left > room[:, None]).any(axis=0)] = 0
            place = int(alike.argmax())
            if not alike[place]:
                place = int(self._left[0].argmax())
            if not self._left[0, place]:
                break
            example, start = self._examples[place], self._starts[place]
            length = example.longest_part(start, *room.tolist())
            if not length:
                break
            pieces.append(Piece(example, start, length))
            room -= (length, example.loss(start, start + length))
            self._set_start(place, start + length)
        yield from [pieces] if not room[0] else _in_powers_of_two(pieces)


def _in_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """An unfilled sequence as shorter ones whose lengths are powers of two, longest first, which need no padding."""
    left = sum(p.length for p in pieces)
    rest = pieces[::-1]
    while left:
        room, own = 1 << left.bit_length() - 1, []
        left -= room
        while room:
            example, start, length = rest.pop()
            if length > room:
                rest.append(Piece(example, start + room, length - room))
            own.append(Piece(example, start, min(length, room)))
            room -= own[-1].length
        yield own


def _packed(examples: Iterable[Example], limits: Limits) -> Iterator[pa.RecordBatch]:
    """Pieces of all examples of a task; its sequence ids follow one another from a number of its own."""
    packer = Packer(limits)
    sequence_id = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []
    held = 0

    def batch() -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                               [field.split()[0] for field in PIECES.split(", ")])

    def sequences() -> Iterator[list[Piece]]:
        for example in examples:
            if len(example.ids):
                yield from packer.add(example)
        yield from packer.finish()

    for pieces in sequences():
        offset = 0
        for example, start, length in pieces:
            rows.append((example.doc_id, start, length, example.ids[start:start + length].tobytes(), len(example.ids),
                         example.loss(start, start + length), sequence_id, offset))
            offset += length
        sequence_id += 1
        held += offset
        if held > IDS_PER_BATCH:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack encoded examples into sequences within all three limits at once.

    ``examples`` has doc_id, ids (little-endian unsigned 32-bit integers) and loss (one byte per id: 1 where the id bears loss,
    as in the answers of instruction data; null if all do). Other columns are not read. Each task packs the examples of
    its partition, so no data moves. An example is cut only where none fits whole. A sequence that its partition or another limit
    leaves unfilled is cut to lengths that are powers of two, so none needs padding.

    Returns one row per piece: doc_id, start (ids of its example before it), length, ids, doc_tokens (ids of its example),
    loss_tokens, sequence_id and offset in its sequence. Null or empty ids give no piece, rows
    repeated with one id are packed each, and an empty table gives an empty result. Sequence ids are unique; they stay the same
    for the same partitions, so store the result before using it twice if the input comes from a shuffle.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        for batch in batches:
            for doc_id, ids, loss in zip(*(batch[c] for c in ("doc_id", "ids", "loss"))):
                marks = loss.as_py()
                before = None if marks is None else np.append(0, np.cumsum(np.frombuffer(marks, np.uint8), dtype=np.int64))
                yield Example(doc_id.as_py(), np.frombuffer(ids.as_py() or b"", "<u4"), before)

    return examples.select(F.col("doc_id").cast("bigint").alias("doc_id"), "ids", "loss").mapInArrow(
        lambda batches: _packed(read(batches), limits), PIECES)


@lru_cache(maxsize=2)
def _word_cache(tokenizer_json: str) -> PieceCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    model = tokenizer.model

    def learn(pieces: list[str]) -> list[bytes]:
        """A word of ASCII letters goes straight to the tokenizer's model, the rest through all its steps."""
        plain = {p: p.removeprefix(" ") for p in pieces if p.isascii()}
        found = {p: array("I", [t.id for t in model.tokenize(word.lower())]).tobytes()
                 for p, word in plain.items() if word.isalpha()}
        others = [p for p in pieces if p not in found]
        for piece, encoding in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            found[piece] = array("I", encoding.ids).tobytes()
        return [found[p] for p in pieces]

    return PieceCache(learn)


def pack_texts(docs: DataFrame, tokenizer_json: str, end_id: int, limits: Limits = Limits(), id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and pack them as :func:`pack_examples` does; all ids bear loss.

    ``tokenizer_json`` is the content of a tokenizer file whose BPE drops white space and lower-cases words. Null text
    is encoded as empty text, which leaves the end id.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        cache, ending = _word_cache(tokenizer_json), np.array([end_id], "<u4")
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for group in in_groups(t.as_py() for t in batch["text"]):
                encoded, lengths = cache.encode(group)
                for part in np.split(encoded, np.cumsum(lengths)[:-1]):
                    yield Example(next(doc_ids), np.append(part, ending))

    return id_and_text(docs, id_col, text_col).mapInArrow(lambda batches: _packed(read(batches), limits), PIECES)
