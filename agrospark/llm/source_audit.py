"""How far the wording of each source lies from the other sources of its language, from exact word counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrospark.session import materialize

BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII characters that are no letters
LEAST_DOCS = 3             # documents of a language that a kept word occurs in
PARTS = 1_000_000_000      # shares are whole numbers of this many parts
TOP = 200                  # words reported per source
TEXT_BYTES = 16_000_000    # text split at a time
HELD_COUNTS = 400_000      # partial counts a task holds before it passes them on
SHARD_COUNTS = 400_000     # counts compared in one task at a time
CELLS = 1_000_000          # entries of a table of words by sources that is computed at a time


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about TEXT_BYTES of text; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + TEXT_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _word_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences ``n`` and documents ``docs`` of each word per language and source of these rows."""
    split = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), BETWEEN_WORDS)
    words = pc.list_flatten(split).dictionary_encode()
    found = pa.table({"doc": pc.list_parent_indices(split), "word": words.indices})
    per_doc = found.group_by(["doc", "word"]).aggregate([([], "count_all")])
    lang, source = (batch[c].dictionary_encode() for c in ("lang", "source"))
    named = pa.table({"lang": pc.take(lang.indices, per_doc["doc"]), "source": pc.take(source.indices, per_doc["doc"]),
                      "word": per_doc["word"], "n": per_doc["count_all"]})
    counts = named.group_by(["lang", "source", "word"]).aggregate([("n", "sum"), ("n", "count")])
    counts = pa.table({"lang": pc.take(lang.dictionary, counts["lang"]), "source": pc.take(source.dictionary, counts["source"]),
                       "word": pc.take(words.dictionary, counts["word"]), "n": counts["n_sum"], "docs": counts["n_count"]})
    return counts.filter(pc.not_equal(counts["word"], ""))


def _merged(tables: list[pa.Table]) -> pa.Table:
    joined = pa.concat_tables(tables).group_by(["lang", "source", "word"]).aggregate([("n", "sum"), ("docs", "sum")])
    return joined.select(["lang", "source", "word", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "word", "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a task's texts, added up as long as they are few."""
    held, fresh, rows = [], [], 0
    for batch in batches:
        for part in _slices(batch):
            fresh.append(_word_counts(part))
            rows += fresh[-1].num_rows
            if rows > HELD_COUNTS:
                held, fresh = [_merged(held + fresh)], []
                rows = 0
                if held[0].num_rows > HELD_COUNTS:
                    yield from held.pop().to_batches()
    if held or fresh:
        yield from _merged(held + fresh).to_batches()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * (count + 1) / total), exactly: long division by steps of 1,000."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of the shares p from the shares q, floor((p - q)^2 / q)."""
    return (p - q) * (p - q) // q


def _compare_shard(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances of the sources of one language over one shard of its words.

    ``counts`` has word, source and n; ``groups`` each source of the language with its total and the language's.
    """
    sources = groups["source"].combine_chunks()
    totals = groups["total"].to_numpy()
    lang_total = groups["lang_total"].to_numpy()[:1]
    size = len(sources)
    among = np.zeros((size, size), np.int64)
    tops: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    names = pa.array([], pa.string())
    if counts.num_rows:
        coded = counts["word"].combine_chunks().dictionary_encode()
        names, word = coded.dictionary, coded.indices.to_numpy()
        place = pc.index_in(counts["source"], sources).to_numpy()
        n, order = counts["n"].to_numpy(), np.argsort(word, kind="stable")
        step = max(1, CELLS // size)
        bounds = np.searchsorted(word[order], np.arange(0, len(names) + step, step))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own, first = order[a:b], i * step
            table = np.zeros((min(step, len(names) - first), size), np.int64)
            table[word[own] - first, place[own]] = n[own]
            p = shares(table, totals)
            for s in range(size):
                among[s] += _gap(p[:, s, None], p).sum(axis=0)
            whole = shares(table.sum(axis=1), lang_total)
            for s in range(size):
                above = np.flatnonzero((table[:, s] > 0) & (p[:, s] > whole))
                tops.append((np.full(len(above), s), above + first, _gap(p[above, s], whole[above])))
    a, b = np.nonzero(~np.eye(size, dtype=bool))
    source, item, value = (np.concatenate(c) for c in zip(*tops)) if tops else (np.zeros(0, np.int64),) * 3
    terms = pa.table({"source": pc.take(sources, pa.array(source)), "part": pa.repeat("term", len(source)),
                      "item": pc.take(names, pa.array(item)), "value": pa.array(value, pa.int64())})
    pairs = pa.table({"source": pc.take(sources, pa.array(a)), "part": pa.repeat("pair", len(a)),
                      "item": pc.take(sources, pa.array(b)), "value": pa.array(among[a, b])})
    found = pa.concat_tables([pairs, terms])
    return found.add_column(0, "lang", pa.repeat(key[0], found.num_rows).cast(pa.string()))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the words of each source with every other source and with the whole of its language.

    Words are runs of letters, A-Z counting as a-z; a language keeps those that at least LEAST_DOCS of its documents have. A
    word's share is (count + 1) / (all counts + kept words), in whole parts of PARTS; distances are floor((p - q)^2 / q). All numbers
    are exact whole numbers. Tasks count the words of their own texts with Arrow functions; the merged counts are compared in
    shards of words, so no task holds a whole language.

    Returns lang, source, part, item, value, rank. Part 'pair' has each other source of the language as item, with the distance
    summed over all kept words; part 'term' the TOP words that the source uses more than its language. Ranks count from 1 by falling
    value, then item. Null columns count as empty text; a source without words is compared too; an empty table gives an empty
    result. Repeated rows count as often as they occur. Other columns are not read. One row per pair of sources is made, so use
    it for columns with thousands of sources at most.
    """
    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    partial = texts.mapInArrow(_partial_counts, "lang string, source string, word string, n bigint, docs bigint")
    words = materialize(
        partial.repartition("lang", "word").groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "word").agg(F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= LEAST_DOCS).select("lang", "word", "sources"))
    counts = words.select("lang", "word", F.inline("sources"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("*").alias("counts"))
    kept = words.groupBy("lang").agg(F.count("*").alias("kept"))
    of_lang = Window.partitionBy("lang")
    groups = materialize(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
        .na.fill(0, ["n", "counts", "kept"])
        .select("lang", "source", "counts", (F.col("n") + F.col("kept")).alias("total"),
                (F.sum("n").over(of_lang) + F.col("kept")).alias("lang_total")))
    shards = (groups.agg(F.sum("counts")).first()[0] or 0) // SHARD_COUNTS + 1
    in_shards = counts.select("lang", F.pmod(F.xxhash64("word"), F.lit(shards)).alias("shard"), "word", "source", "n")
    every = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")).alias("shard"),
                          "source", "total", "lang_total")
    found = in_shards.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard")).applyInArrow(
        _compare_shard, "lang string, source string, part string, item string, value bigint")
    found = materialize(found)
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)
