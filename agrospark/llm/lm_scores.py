"""Stupid-backoff language-model scores of every text against the rest of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.llm.common import id_and_text
from agrospark.llm.contamination import normal_words
from agrospark.session import materialize

BLOCK_WORDS = 2_000_000   # words of consecutive texts whose n-grams are looked up together
RANGE_WORDS = 3_000_000   # corpus words per range of n-gram hashes; one task counts one range
BACKOFF = 0.4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ENTRIES = "range int, block bigint, keys binary, counts binary"


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed byte place by byte place, as their high bytes are mostly alike."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(places.tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(places.T.tobytes(), kind)


def _pack_steps(keys: np.ndarray) -> bytes:
    """Hashes as the steps between them, which take fewer bytes where many hashes are sorted."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "u8"), dtype=np.uint64)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of the words in a block's word list, many texts to a row."""
    first, made = TaskContext.get().partitionId() << 32, 0
    ids: list[int | None] = []
    lengths: list[int] = []
    streams: list[np.ndarray] = []
    numbers: dict[bytes, int] = {}

    def block() -> pa.RecordBatch:
        nonlocal made
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        words = np.concatenate(streams)
        # Frequent words get the low numbers, which compress best.
        order = np.lexsort((hashes, -np.bincount(words, minlength=len(hashes))))
        renumbered = np.empty(len(order), np.uint32)
        renumbered[order] = np.arange(len(order), dtype=np.uint32)
        row = pa.record_batch([
            pa.array([first + made]), pa.array([ids.copy()], pa.list_(pa.int64())), pa.array([_pack(np.array(lengths, np.int64))]),
            pa.array([_pack(renumbered[words])]), pa.array([_pack_steps(hashes[order])]), pa.array([sum(lengths)])],
            ["block", "ids", "lengths", "words", "hashes", "n"])
        made += 1
        for held in (ids, lengths, streams, numbers):
            held.clear()
        return row

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = normal_words(text.as_py())
            ids.append(doc_id)
            lengths.append(len(words))
            streams.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint32, len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield block()
                size = 0
    if ids:
        yield block()


def _gram_keys(lengths: np.ndarray, words: np.ndarray, hashes: np.ndarray, order: int) -> list[np.ndarray]:
    """For each n from 1 to ``order``, the hash of the n-gram that ends at each word; 0 where a text is too short."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = hashes[words] if len(words) else np.zeros(0, np.uint64)
    keys = [(last * _MIX) | np.uint64(1)]
    for n in range(2, order + 1):
        grown = np.zeros(len(words), np.uint64)
        mixed = (keys[-1][:-1] ^ (keys[-1][:-1] >> np.uint64(31))) * _MIX + last[1:]
        grown[1:] = (mixed ^ (mixed >> np.uint64(29))) * _MIX | np.uint64(1)
        keys.append(np.where(place >= n - 1, grown, np.uint64(0)))
    return keys


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _entries(order: int, ranges: int):
    """A block's distinct n-grams with their counts, cut by hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams = _gram_keys(_unpack(row["lengths"], "i8"), _unpack(row["words"], "u4"), _unpack_steps(row["hashes"]), order)
                keys, counts = np.unique(np.concatenate(grams), return_counts=True)
                cuts = np.searchsorted(_range_of(keys, ranges), np.arange(ranges + 1))
                for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if b > a:
                        yield pa.record_batch([pa.array([r], pa.int32()), pa.array([row["block"]]), pa.array([_pack_steps(keys[a:b])]),
                                               pa.array([_pack(counts[a:b].astype("u4"))])], ["range", "block", "keys", "counts"])
    return run


def _total_counts(table: pa.Table) -> pa.Table:
    """Add up one hash range over all blocks, and answer each block in the order of its own n-grams."""
    keys = [_unpack_steps(k.as_py()) for k in table["keys"]]
    counts = np.concatenate([_unpack(c.as_py(), "u4") for c in table["counts"]])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(where, counts, len(distinct)).astype("u8")[where]
    answers = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table([table["range"], table["block"], pa.array([_pack(a) for a in answers])], ["range", "block", "totals"])


def _others(keys: np.ndarray, doc: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Corpus count of each n-gram without the occurrences in its own text.

    ``totals`` has one count for each distinct key, in the order of the keys.
    """
    order = np.argsort(keys, kind="stable")  # equal n-grams stay in the order of their texts
    keys, doc = keys[order], doc[order]
    new = np.diff(keys, prepend=~keys[:1]) != 0
    own = np.diff(np.flatnonzero(new | (np.diff(doc, prepend=-1) != 0)), append=len(keys))
    others = np.empty(len(keys), np.int64)
    others[order] = np.where(keys != 0, totals[np.cumsum(new) - 1].astype(np.int64) - np.repeat(own, own), 0)
    return others


def _scores(order: int, corpus_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = _unpack(row["lengths"], "i8")
                grams = _gram_keys(lengths, _unpack(row["words"], "u4"), _unpack_steps(row["hashes"]), order)
                doc = np.repeat(np.arange(len(lengths)), lengths)
                found = sorted(row["answers"] or [], key=lambda a: a["range"])
                totals = np.concatenate([np.zeros(0, "u8"), *(_unpack(a["totals"], "u8") for a in found)])
                counts = np.split(_others(np.concatenate(grams), np.tile(doc, order), totals), order)
                rest = np.maximum(corpus_words - lengths, 1)[doc]
                shorter = counts[0]
                # A word that no other text has counts as seen once.
                score = np.log(np.maximum(shorter, 1) / rest)
                for keys, count in zip(grams[1:], counts[1:]):
                    context = np.append(1, shorter[:-1])
                    seen = count > 0
                    score = np.where(seen, np.log(np.maximum(count, 1) / np.maximum(context, 1)),
                                     score + np.where(keys != 0, np.log(BACKOFF), 0))
                    shorter = count
                yield pa.record_batch([pa.array(row["ids"], pa.int64()), pa.array(lengths),
                                       pa.array(np.bincount(doc, score, len(lengths)))], ["doc_id", "n_words", "log_score"])
    return run


def lm_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """Score each text with stupid backoff over n-gram counts of all other texts.

    A word scores count(n-gram) / count(n-gram without the word) for the longest n-gram up to ``order`` that
    another text has, times 0.4 for each step down. The counts leave out the text's own occurrences, or every
    n-gram would be known. Each block of texts sends its distinct n-grams once to the hash ranges that count them, so
    frequent n-grams make no hot key, and gets their totals back.

    Returns one row per input row: doc_id, n_words, log_score (sum of natural logarithms), per_word (its mean; null
    without words). Null text counts as empty; null and repeated ids are passed on. Other columns are not read.
    """
    blocks = materialize(id_and_text(docs, id_col, text_col).mapInArrow(
        _encode_blocks, "block bigint, ids array<bigint>, lengths binary, words binary, hashes binary, n bigint"))
    words = blocks.agg(F.sum("n")).first()[0] or 0
    ranges = max(1, -(-words // RANGE_WORDS))
    answers = (blocks.mapInArrow(_entries(order, ranges), _ENTRIES).groupBy("range")
               .applyInArrow(_total_counts, "range int, block bigint, totals binary")
               .groupBy("block").agg(F.collect_list(F.struct("range", "totals")).alias("answers")))
    scored = (blocks.join(answers, "block", "left").select("ids", "lengths", "words", "hashes", "answers")
              .mapInArrow(_scores(order, words), "doc_id bigint, n_words bigint, log_score double"))
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
