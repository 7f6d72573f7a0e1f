"""Find benchmark passages in a corpus with an Aho-Corasick automaton over their words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.llm.common import id_and_text, numbered_columns
from agrospark.session import materialize

# Benchmark words in one automaton, which then takes about 200 MB; more words make more automata.
BLOCK_WORDS = 200_000
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))
# Columns that a pass adds behind a table's own.
_FOUND = ("_n_words bigint, _hits array<struct<first:bigint,last:bigint>>, "
          "_spans array<struct<start:bigint,end:bigint>>, _items array<string>")
_PAIRS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def normal_words(text: str) -> list[bytes]:
    """Words of ASCII letters and digits and all other characters beyond ASCII; A-Z become a-z."""
    return text.encode().translate(_NORMAL).split()


def _passages(window: int):
    """Cut the words of long items into parts that share window - 1 words with the next part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words = normal_words(text)
                rows += [(item, b" ".join(words[at:at + 1000 + window - 1]).decode(), len(words[at:at + 1000]))
                         for at in range(0, max(len(words) - window + 1, min(len(words), 1)), 1000)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ([], [], []), (pa.string(), pa.string(), pa.int64()))], ["item", "words", "n"])
    return run


@lru_cache(maxsize=1)
def _automaton(passages: tuple[tuple[str | None, str], ...], window: int):
    """Word numbers and the automaton; each pattern carries its length and its items."""
    from ahocorasick import KEY_SEQUENCE, STORE_ANY, Automaton

    numbers: dict[bytes, int] = {}
    items = defaultdict(set)
    for item, text in passages:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in text.encode().split()]
        for at in range(max(1, len(words) - window + 1)):
            items[tuple(words[at:at + window])].add(item)
    automaton = Automaton(STORE_ANY, KEY_SEQUENCE)
    for pattern, found_in in items.items():
        automaton.add_word(pattern, (len(pattern), found_in))
    automaton.make_automaton()
    return numbers, automaton


def _join_range(ranges: list[list[int]], start: int, end: int) -> None:
    """Add a range whose end is not before the last one's; ranges that touch become one."""
    while ranges and start <= ranges[-1][1] + 1:
        last = ranges.pop()
        start, end = min(start, last[0]), max(end, last[1])
    ranges.append([start, end])


def _scan(passages: tuple[tuple[str | None, str], ...], window: int, text_at: int):
    """Search texts for a block's windows, and add what is found to the last four columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, automaton = _automaton(passages, window) if passages else ({}, None)
        for batch in batches:
            counts, hits, spans, items = [], [], [], []
            for value, old_hits, old_items in zip(batch.column(text_at), batch["_hits"].to_pylist(), batch["_items"].to_pylist()):
                text = value.as_py() or ""
                words = normal_words(text)
                own: list[list[int]] = []
                found: set[str | None] = set(old_items)
                if words and automaton:
                    for end, (length, names) in automaton.iter(tuple(map(numbers.get, words, repeat(0)))):
                        found |= names
                        _join_range(own, end - length + 1, end)
                runs: list[list[int]] = []
                for first, last in sorted([*own, *((h["first"], h["last"]) for h in old_hits)], key=tuple):
                    _join_range(runs, first, last)
                places = [m.span() for m in _WORD.finditer(text)] if runs else []
                counts.append(len(words))
                hits.append([{"first": a, "last": b} for a, b in runs])
                spans.append([{"start": places[a][0], "end": places[b][1]} for a, b in runs])
                items.append(sorted(found - {None}))
            found_columns = [pa.array(counts, pa.int64()), pa.array(hits, _PAIRS), pa.array(spans, _SPANS),
                             pa.array(items, pa.list_(pa.string()))]
            yield pa.record_batch([*batch.columns[:-4], *found_columns], names=batch.schema.names)
    return run


@dataclass(frozen=True)
class BenchmarkBlocks:
    """The benchmark's passages as a stored table, read in ``count`` blocks, each small enough for one automaton."""

    passages: DataFrame
    count: int

    def __iter__(self) -> Iterator[tuple[tuple[str | None, str], ...]]:
        block = F.pmod(F.xxhash64("item", "words"), F.lit(self.count))
        for i in range(self.count):
            yield tuple(sorted(((r["item"], r["words"]) for r in self.passages.where(block == i).collect()), key=str))


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 13,
                     block_words: int = BLOCK_WORDS) -> BenchmarkBlocks:
    """The benchmark's words in blocks of about ``block_words``; only the block in use leaves the stored table."""
    items = benchmark.select(benchmark[id_col].cast("string").alias("item"),
                             F.coalesce(benchmark[text_col].cast("string"), F.lit("")).alias("text"))
    passages = materialize(items.mapInArrow(_passages(window), "item string, words string, n bigint").distinct())
    total = passages.agg(F.sum("n")).first()[0] or 0
    return BenchmarkBlocks(passages, max(1, -(-total // block_words)))


def _marked(docs: DataFrame, blocks: BenchmarkBlocks, text_col: str, window: int) -> DataFrame:
    """``docs`` with the columns of _FOUND behind its own; each block takes one pass over the texts."""
    empty = {part.split()[0]: part.split(" ", 1)[1] for part in _FOUND.split(", ")}
    rows = docs.select("*", *(F.lit(0).cast(kind).alias(name) if kind == "bigint" else F.array().cast(kind).alias(name)
                              for name, kind in empty.items()))
    for i, block in enumerate(blocks):
        # A stored table between passes keeps one automaton in memory at a time.
        rows = (materialize(rows) if i else rows).mapInArrow(_scan(block, window, docs.columns.index(text_col)), rows.schema)
    return rows


def _hit_words():
    return F.aggregate("_hits", F.lit(0).cast("bigint"), lambda n, x: n + x["last"] - x["first"] + 1)


def benchmark_hits(docs: DataFrame, blocks: BenchmarkBlocks, id_col: str = "doc_id",
                   text_col: str = "text", window: int = 13) -> DataFrame:
    """Mark the words of each text that lie in a benchmark window.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. One automaton over
    all windows reads each text once; a benchmark of several blocks takes one pass for each block.

    Returns one row per input row: doc_id, n_words, n_hit (words inside an occurrence), items (ids of the items
    that occur, sorted as strings), spans (the passages as code-point offsets of the original text, end exclusive).
    Null and empty texts have no words; empty items match nothing; items without an id mark words but are not named.
    Null and repeated ids are passed on. Other columns are not read.
    """
    return _marked(id_and_text(docs, id_col, text_col), blocks, "text", window).select(
        "doc_id", F.col("_n_words").alias("n_words"), _hit_words().alias("n_hit"), F.col("_items").alias("items"),
        F.col("_spans").alias("spans"))


def drop_contaminated(docs: DataFrame, blocks: BenchmarkBlocks, text_col: str = "text",
                      window: int = 13, percent: int = 5) -> DataFrame:
    """Rows of ``docs`` without those whose benchmark words are at least ``percent`` % of all their words."""
    plain = numbered_columns(docs)
    marked = _marked(plain, blocks, plain.columns[docs.columns.index(text_col)], window)
    kept = marked.where((_hit_words() == 0) | (100 * _hit_words() < percent * F.col("_n_words")))
    return kept.select(plain.columns).toDF(*docs.columns)
