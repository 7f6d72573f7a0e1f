"""Encode texts by the pieces that byte-level BPE never joins, so that each distinct piece is encoded once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space followed by the characters up to the next white space. The split pattern of
# byte-level BPE always ends a match between such a character and white space.
_PIECE = re.compile(r"\s*\S+|\s+")
# White space for Python but ordinary characters for the split pattern.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Runs of white space in which the split pattern may join a space to the one before it.
_LONG_SPACE = r"[\pZ\t-\r\x{85}]{2}([\pZ\t-\r\x{85}]|\z)|[\x1c-\x1f]"
# An ASCII mark behind a letter always begins a new match of the split pattern.
_LETTER_AND_MARK = r"(\pL)([!-/:-@\[-`{-~])"
_LONGEST_KEPT = 64


def cut(text: str) -> list[str]:
    """Pieces of a text that encode independently; joined they are the text."""
    return [text] if _SEPARATORS.search(text) else _PIECE.findall(text)


class PieceCache:
    """Encoded pieces of one worker: about ``most`` of them, those used last.

    ``learn`` encodes a list of new pieces into ids, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]], most: int = 500_000):
        self._learn = learn
        self._half = most // 2
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def _find(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of these distinct pieces."""
        found = list(map(self._young.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            ids = found[i] = self._old.get(pieces[i])
            if ids is None:
                new.append(i)
        for i, ids in zip(new, self._learn([pieces[i] for i in new])):
            found[i] = ids
        self._young.update((pieces[i], found[i]) for i in missing if len(pieces[i]) <= _LONGEST_KEPT)
        if len(self._young) > self._half:
            self._old, self._young = self._young, {}
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        plain = pa.array(texts, pa.large_string())
        long_space = pc.match_substring_regex(plain, _LONG_SPACE)
        odd = {i: cut(texts[i]) for i in np.flatnonzero(long_space.to_numpy(zero_copy_only=False)).tolist()}
        if odd:
            plain = pc.if_else(long_space, "", plain)
        marked = pc.replace_substring_regex(plain, _LETTER_AND_MARK, "\\1\x1f\\2")
        marked = pc.replace_substring(pc.replace_substring(marked, " ", "\x1f "), "\n", "\x1f\n\x1f")
        split = pc.split_pattern(marked, "\x1f")
        coded = split.flatten().dictionary_encode()
        starts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        codes = coded.indices.to_numpy().copy()
        values = self._find(coded.dictionary.to_pylist())
        # A text with long white space stands in one piece, which is joined from its own pieces.
        codes[starts[list(odd)]] = np.arange(len(values), len(values) + len(odd))
        own = list(set(chain.from_iterable(odd.values())))
        ids_of = dict(zip(own, self._find(own)))
        values += [b"".join(map(ids_of.__getitem__, pieces)) for pieces in odd.values()]
        kind = np.int64 if sum(map(len, texts)) > 2**28 else np.int32
        sizes = np.fromiter(map(len, values), kind, len(values)) // 4
        begins = np.cumsum(sizes, dtype=kind) - sizes
        lengths = sizes[codes]
        ends = np.cumsum(lengths, dtype=kind)
        places = np.repeat(begins[codes] - (ends - lengths), lengths) + np.arange(ends[-1], dtype=kind)
        return np.frombuffer(b"".join(values), "<u4")[places], np.add.reduceat(lengths, starts)


def in_groups(texts: Iterable[str], most_chars: int = 2_000_000) -> Iterable[list[str]]:
    """Consecutive texts in lists of about ``most_chars`` characters; a longer text is alone.

    After each list, memory that Arrow keeps for later use goes back to the system. Worker processes live on after
    their task and would hold it through all later steps of a job.
    """
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > most_chars:
            yield group
            pa.default_memory_pool().release_unused()
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
        pa.default_memory_pool().release_unused()
