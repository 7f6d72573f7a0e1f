"""Byte-level BPE encoding and decoding with a segment tree over pair ranks."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from agrospark.llm.common import id_and_text
from agrospark.llm.pieces import PieceCache, in_groups

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_PAIR = 1 << 62


def parse_ranks(ranks_text: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks_text.splitlines()) if token}


def merge_bytes(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pretoken: always merge the leftmost pair of lowest rank.

    A segment tree over the byte positions holds ``rank * size + position`` of the pair that starts
    at each live token, so its root is the next merge. A merge changes three leaves at most: the merged
    token's, its left neighbour's and that of the token which goes. That makes n log n steps for n bytes.
    """
    if data in ranks:
        return [ranks[data]]
    count = len(data)
    size = 1 << (count - 1).bit_length()
    after = list(range(1, count + 1))      # start of the next token
    before = list(range(-1, count - 1))    # start of the token before
    rank_of = ranks.get
    tree = [_NO_PAIR] * (2 * size)
    for i in range(count - 1):
        rank = rank_of(data[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    while tree[1] != _NO_PAIR:
        at = tree[1] % size
        gone = after[at]
        end = after[at] = after[gone]
        if end < count:
            before[end] = at
        left = before[at]
        own = rank_of(data[at:after[end]]) if end < count else None
        beside = rank_of(data[left:end]) if left >= 0 else None
        for place, rank in ((gone, None), (at, own), (left, beside)):
            value = _NO_PAIR if rank is None else rank * size + place
            i = size + place
            if place < 0 or tree[i] == value:
                continue
            tree[i] = value
            while i > 1:
                other = tree[i ^ 1]
                if other < value:
                    value = other
                i >>= 1
                if tree[i] == value:
                    break
                tree[i] = value
    ids, at = [], 0
    while at < count:
        ids.append(ranks[data[at:after[at]]])
        at = after[at]
    return ids


class ByteBpe:
    """Encoder and decoder for one rank table and split pattern."""

    def __init__(self, ranks_text: str, pattern: str = SPLIT_PATTERN):
        self.ranks = parse_ranks(ranks_text)
        self._split = regex.compile(pattern)
        self._bytes = {rank: token for token, rank in self.ranks.items()}
        self._cache = PieceCache(lambda pieces: map(self._encode_piece, pieces))

    def _encode_piece(self, piece: str) -> bytes:
        ids: list[int] = []
        for match in self._split.findall(piece):
            ids += merge_bytes(match.encode(), self.ranks)
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        ids, lengths = self._cache.encode(texts)
        return [part.tobytes() for part in np.split(ids, np.cumsum(lengths)[:-1])]

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(ranks_text: str, pattern: str) -> ByteBpe:
    return ByteBpe(ranks_text, pattern)


def _encode(ranks_text: str, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_text, pattern)
        for batch in batches:
            done = 0
            for group in in_groups(t.as_py() for t in batch["text"]):
                ids = coder.encode(group)
                yield pa.record_batch([batch["doc_id"].slice(done, len(group)),
                                       pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                                       pa.array([coder.decode(x) for x in ids], pa.binary())],
                                      ["doc_id", "n_tokens", "ids", "decoded"])
                done += len(group)
    return run


def encode_texts(docs: DataFrame, ranks_text: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode texts with byte-level BPE and decode the ids again.

    ``ranks_text`` is the content of a rank file. Returns one row per input row: doc_id, n_tokens, ids
    (little-endian unsigned 32-bit integers), decoded (UTF-8 bytes). Null text counts as empty text and has no
    ids; null and repeated doc_ids are passed on as they are. Other columns are not read.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _encode(ranks_text, pattern), "doc_id bigint, n_tokens bigint, ids binary, decoded binary")
