"""Distances between sources against a plain computation with unbounded integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from agrospark.llm import jobs, source_audit

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_rows(rows):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        found = Counter(WORD.findall(text.translate(UPPER)))
        docs[lang].update(found.keys())
        counts[lang, source].update(found)
    out = []
    for lang in docs.keys() | {lang for lang, _ in counts}:
        kept = [w for w, n in docs[lang].items() if n >= 3]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def share_of(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        shares = {s: share_of(c) for s, c in groups.items()}
        whole = share_of(sum(groups.values(), Counter()))
        for s, p in shares.items():
            pairs = [(other, sum((p[w] - q[w])**2 // q[w] for w in kept)) for other, q in shares.items() if other != s]
            terms = [(w, (p[w] - whole[w])**2 // whole[w]) for w in kept if groups[s][w] and p[w] > whole[w]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1) if part == "pair" or i <= 200]
    return out


def texts(count=1500):
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdeäé日") for _ in range(draw.randint(1, 4))) for _ in range(900)]
    rows = [(draw.choice(["en", "de", None, "x"]), draw.choice(["web", "web", "web", "news", "", None, "book"]),
             " ".join(draw.choice(words).title() for _ in range(min(int(draw.paretovariate(0.7)), 500))) + draw.choice([".", " 1a2B-c", "\n\x1f"]))
            for _ in range(count)]
    return rows + [("en", "web", None), ("en", "silent", "123 ..."), ("none", "a", ""), ("none", "b", "once"), ("en", "web", "The " * 100_000)]


@pytest.mark.parametrize("small", [False, True])
def test_distances_equal_a_plain_computation(spark, tmp_path, monkeypatch, small):
    rows = texts()
    if small:
        monkeypatch.setattr(source_audit, "SHARD_COUNTS", 300)  # many shards
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, source string, text string, rank int").repartition(4)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.source_divergence(spark, str(tmp_path))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(expected_rows(rows))


def test_partial_counts_in_slices(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_audit, "TEXT_BYTES", 100)
    monkeypatch.setattr(source_audit, "HELD_COUNTS", 50)
    rows = [(a or "", b or "", c or "") for a, b, c in texts(300)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], ["lang", "source", "text"])
    found, docs = Counter(), Counter()
    for part in source_audit._partial_counts(iter([batch, batch.slice(0, 0), batch.slice(7)])):
        for r in part.to_pylist():
            found[r["lang"], r["source"], r["word"]] += r["n"]
            docs[r["lang"], r["source"], r["word"]] += r["docs"]
    want, want_docs = Counter(), Counter()
    for lang, source, text in rows + rows[7:]:
        own = Counter(WORD.findall(text.translate(UPPER)))
        want.update({(lang, source, w): n for w, n in own.items()})
        want_docs.update((lang, source, w) for w in own)
    assert found == want and docs == want_docs


def test_shares_are_exact():
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 10**15, 1000)
    totals = counts + draw.integers(1, 10**15, 1000)
    assert source_audit.shares(counts, totals).tolist() == [
        1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, totals)]


def test_empty_table(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
