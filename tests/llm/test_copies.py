"""Exact and near duplicates against brute force."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from agrospark.llm.common import connected_components
from agrospark.llm.exact_copies import drop_copies, exact_copies
from agrospark.llm import near_copies as near

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SCHEMA = "doc_id bigint, text string, keep_id string, kept int, cluster string, label binary"


def table(spark, rows, parts=5):
    """Documents with extra columns named like columns that the operators use."""
    full = [(i, t, "x", 1, "c", b"l") for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(parts)


def shingles(text, n):
    words = (text or "").encode().translate(LOWER).split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(rows, n, percent):
    """Lowest id reachable over all pairs of texts at or above the limit."""
    sets = [(i, shingles(t, n)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (find(i), len(s)) for i, s in sets}


def edited_copies(seed=3):
    """Made-up texts in groups of edited copies around and below the limit."""
    draw = random.Random(seed)
    rows, words = [], [f"w{i}" for i in range(3000)]
    for group in range(25):
        base = [draw.choice(words) for _ in range(draw.randint(5, 160))]
        for _ in range(draw.randint(1, 14)):
            text = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 25))):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append(" ".join(text))
    rows += [None, "", " \t\n", "One two", "one  TWO", "one two three", "Ünï wörds", "ünï wörds", "x " * 50_000]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_keep_one_row_of_each_text(spark, keep):
    draw = random.Random(1)
    rows = [(i * 7 - 500, draw.choice(["hot", None, "", "a", "A", "a ", "é" * 9999, str(i)])) for i in range(600)]
    found = {r["doc_id"]: r for r in exact_copies(table(spark, rows), keep=keep, fan_in=2).collect()}
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        best = min(ids) if keep == "smallest" else max(ids)
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (best, len(ids), i == best)
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_and_null_ids(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (None, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (3, None), (4, "")])
    found = exact_copies(docs).collect()
    assert len(found) == 9
    assert all(r["keep_id"] == 1 and r["group_size"] == 3 for r in found if r["text_sha256"] == hashlib.sha256(b"a").hexdigest())
    left = sorted((r["text"] or "", r["doc_id"]) for r in drop_copies(docs).collect())
    assert left == [("", 3), ("a", 1), ("b", 2), ("c", 2), ("d", None)]
    odd = docs.withColumns({"digest": F.lit("x"), "own_digest": F.lit(1), "id": F.lit(2)})
    assert drop_copies(odd).columns == odd.columns and drop_copies(odd).count() == 5


def test_near_copies_match_all_pairs(spark):
    rows = edited_copies()
    found = near.near_copies(table(spark, rows), words=4)
    got = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found.collect()}
    assert got == components(rows, 4, 80)
    assert {r["doc_id"] for r in found.where("kept").collect()} == {i for i, (c, _) in got.items() if i == c}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_ROWS", 40)
    draw = random.Random(5)
    base = [f"w{draw.randrange(5000)}" for _ in range(300)]
    rows = [(i, " ".join(base[:i % 290] + [f"new{i}"] + base[i % 290 + 1:])) for i in range(400)]
    found = near.near_copies(table(spark, rows), words=5).collect()
    assert {r["component_id"] for r in found} == {0}


def test_pairs_among_many_texts_of_one_template(spark, monkeypatch):
    """Made-up texts share most words but stay below the limit, except for pairs spread among them."""
    monkeypatch.setattr(near, "BLOCK_ROWS", 8)
    monkeypatch.setattr(near, "WINDOW", 8)
    draw = random.Random(11)
    base, texts = [f"w{i}" for i in range(160)], []
    for i in range(700):
        texts.append(" ".join(base + [f"own{i}_{j}" for j in range(30)]))
        if i % 7 == 0:
            texts.append(" ".join(base + [f"own{i}_{j}" for j in range(15)] + [f"new{i}_{j}" for j in range(15)]))
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    got = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near.near_copies(table(spark, rows), words=4).collect()}
    assert got == components(rows, 4, 80)
    assert len({c for c, _ in got.values()}) == 700


def test_near_copies_of_null_ids_and_repeats(spark):
    text = "one two three four five six seven"
    docs = table(spark, [(5, text), (5, text), (None, text), (4, text + " "), (9, None)])
    got = sorted((r["doc_id"] or -1, r["component_id"], r["kept"]) for r in near.near_copies(docs).collect())
    assert got == [(-1, None, True), (4, 4, True), (5, 4, False), (5, 4, False), (9, 9, True)]
    assert sorted(r["doc_id"] or -1 for r in near.drop_near_copies(docs).collect()) == [-1, 4, 9]


def test_empty_tables(spark):
    docs = table(spark, [])
    for found in (exact_copies(docs), drop_copies(docs), near.near_copies(docs), near.drop_near_copies(docs)):
        assert found.count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 150)] + [(7, i) for i in range(200, 300)] + [(3, 3), (1000, 7), (6, 1000)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert got == {i: 100 for i in range(100, 151)} | {i: 6 for i in [6, 7, 1000, *range(200, 300)]}
