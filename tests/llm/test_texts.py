"""Contamination, secrets, toxicity, page text, shards and language-model scores on small made-up rows."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrospark.llm import contamination, jobs, lm_scores, main_text, secrets, shards, toxicity
from tests.conftest import data_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def docs_of(spark, texts):
    """Documents in order, plus a column named like a result column."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words string")


@pytest.mark.parametrize("block_words", [10, 200_000])
def test_benchmark_windows_against_brute_force(spark, block_words):
    draw = random.Random(3)

    def words(n):
        return [draw.choice(["Aa", "b1", "çÉ", "d", "e"]) for _ in range(n)]
    items = [(10, words(30)), (9, words(3)), (2, words(13)), (2, words(14)), (7, []), (None, words(5)), (8, None)]
    items = [(i, None if w is None else "-".join(w)) for i, w in items] + [(11, "q " * 1200 + "tail")]
    texts = [None, "", "...", *(" ".join(words(draw.randint(1, 60))) for _ in range(120))]
    texts += [f"{' '.join(words(n))} ({t.upper()})! {' '.join(words(n))}" for n in (0, 8, 90) for _, t in items if t]
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id bigint, text string, item int")
    blocks = contamination.benchmark_blocks(table, block_words=block_words)
    assert blocks.count > 1 or block_words > 10
    docs = docs_of(spark, texts)
    found = {r["doc_id"]: r for r in contamination.benchmark_hits(docs, blocks).collect()}
    assert len(found) == len(texts)
    windows = [(i, w[at:at + 13]) for i, t in items if (w := plain_words(t)) for at in range(max(1, len(w) - 12))]
    clean = set()
    for doc_id, text in enumerate(texts):
        own, hit, names = plain_words(text), set(), set()
        for i, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(i)
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"]) == (len(own), len(hit))
        assert row["items"] == sorted(str(n) for n in names if n is not None)
        marked = [w for s in row["spans"] for w in plain_words(text[s["start"]:s["end"]])]
        assert marked == [own[i] for i in sorted(hit)]
        if not hit or 20 * len(hit) < len(own):
            clean.add(doc_id)
    left = contamination.drop_contaminated(docs.withColumnRenamed("n_words", "_hits"), blocks).withColumnRenamed("_hits", "n_words")
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == clean


def test_empty_benchmark_and_documents(spark):
    nothing = contamination.benchmark_blocks(spark.createDataFrame([], "item_id bigint, text string"))
    assert contamination.benchmark_hits(docs_of(spark, ["a b"]), nothing).first()["n_hit"] == 0
    assert contamination.benchmark_hits(docs_of(spark, []), nothing).count() == 0


def test_trigram_queries_of_the_rules():
    queries = {r.kind: secrets.trigram_query(r.pattern) for r in secrets.RULES}
    assert queries["hex"] == [] and queries["access"] == [{frozenset({"aki", "kia"})}]
    assert frozenset({"tok", "oke", "ken"}) in queries["assign"][0] and len(queries["assign"]) == 1
    assert secrets.trigram_query("ab?cd+xyz") == [{frozenset({"xyz"})}]


def test_secrets_against_brute_force(spark):
    draw = random.Random(6)
    # Made-up strings that look like credentials, for this test only.
    pieces = ["password", "PassWd", "api_key", "APIKEY", "Token", "secret", ":", "=", " ", "  ", '"', "'", "abc123", "é\U0001f600",
              "AKIA", "AKIAQWERTY12345678", "0123456789abcdef", "deadbeef", "/+._-", "\n", "x"]
    texts = [None, "", "secret: token: abcdefgh", "token=" + "a" * 30 + " AKIA" + "B" * 16]
    texts += ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 40))) for _ in range(1500)]
    found = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(docs_of(spark, texts)).collect()}
    patterns = [(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    assert sum(map(len, found.values())) > 500
    for doc_id, text in enumerate(texts):
        expected = sorted((m.start(), i, m.end()) for i, (p, group, least) in enumerate(patterns)
                          for m in re.finditer(p, text or "") if len(m[group]) >= least)
        assert [tuple(s) for s in found[doc_id]] == expected, text


def test_secret_counts_of_texts_with_several_secrets(spark, tmp_path):
    # Made-up strings that look like credentials, for this test only.
    texts = ["token=abcdef password=ghijkl AKIA" + "B" * 16 + " secret=mnopqr " + "0f" * 12, "0f" * 12 + " AKIA" + "C" * 16, None]
    docs_of(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in found] == [(3, 1, 1), (0, 1, 1), (0, 0, 0)]


def test_rules_without_trigrams_search_every_text(spark):
    digits = (secrets.Rule("digits", "[0-9]+", 0, 3),)
    found = secrets.find_secrets(docs_of(spark, ["ab 12 345", None]), rules=digits).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r["secrets"]] for r in found] == [[(6, 0, 9)], []]


def test_secret_scan_runs_without_python(spark):
    plan = secrets.find_secrets(docs_of(spark, ["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan.replace("ArrowEval", "Arrow")


def segment_scores(scores, step):
    """Maximal segments by the recursive definition: the best one, then those on either side."""
    best = max(((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    start = -best[2]
    end = start - best[1]
    left, right = segment_scores(scores[:start], step), segment_scores(scores[end:], step)
    return [*left, (start, end - 1, best[0]), *((a + end, b + end, s) for a, b, s in right)]


def test_segments_match_the_recursive_definition():
    draw = random.Random(8)
    for _ in range(300):
        odds = [draw.choice([0, 0, 0, 1.13, 2.41, 3.07]) for _ in range(draw.randint(0, 25))]
        places = [i for i, o in enumerate(odds) if o]
        got = toxicity.maximal_segments(places, [odds[i] for i in places], 0.77)
        expected = segment_scores([o - 0.77 for o in odds], 0.77)
        assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in expected]


def test_segment_search_takes_linear_time():
    def seconds(words):
        # Ever lower sums keep all segments open, which is the costliest case.
        start = time.process_time()
        assert len(toxicity.maximal_segments(list(range(0, 10 * words, 10)), [2.0] * words, 0.5)) == words
        return time.process_time() - start
    assert seconds(400_000) < 20 * max(seconds(40_000), 0.02)


def test_toxicity_on_held_out_documents(spark):
    scored = jobs.toxicity_scores(spark, f"{data_root()}/sf0.1")
    labels = spark.read.parquet(f"{data_root()}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    table = Counter((r["predicted"], r["toxic"]) for r in rows)
    assert table[1, 1] >= 0.85 * (table[1, 1] + table[0, 1]) and table[1, 0] <= 0.01 * len(rows)


def test_toxicity_without_usable_labels(spark):
    docs = docs_of(spark, ["a b", None, ""])
    for labels in ([], [(0, None), (None, 1)], [(0, 1)], [(0, 0), (1, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert [r["toxicity"] < 0.5 for r in toxicity.score_toxicity(docs, model).collect()] == [True] * 3
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_article_is_kept_and_the_rest_dropped(spark):
    page = """<html><head><title>T &amp; x</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <nav><ul><li><a href="/">Home</a></li></ul></nav><header>Site name</header><div class="ad">Buy this now today</div>
      <article><h1>Head &lt;line&gt;</h1><p><b>First&nbsp;part<br>goes   on.<p>Se<i>con</i>d <a title="a>b" href=x>link</a>.</p><p>Short.</p>
      <aside>Beside</aside><div class="comments"><p>A reader says a lot of things here.</p></div><p>Last &copy; one.</p></article>
      <form>Search <input></form><!-- <p>hidden</p> --><footer>&copy; 2024 the owner of the site</footer>"""
    flat = "<div>Menu</div><div><a href=a>One</a></div><p>" + "many words here " * 30 + "<p>" + "and more of them " * 25 + "<div><a href=b>Next</a></div>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<article>cut off <b"), (5, "u", "<nav>only"), (6, "u", flat)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    found = {r["page_id"]: r for r in main_text.main_text(pages).collect()}
    assert found[1]["text"] == "Head <line> First part goes on. Second link. Short. Last © one."
    assert (found[2]["text"], found[3]["text"], found[5]["text"], found[5]["n_chars"]) == ("", "", "", 0)
    assert found[None]["text"].startswith("cut off")
    assert found[6]["text"] == ("many words here " * 30 + "and more of them " * 25).strip()


@pytest.mark.parametrize("around", [
    '<body class="single has-sidebar"><article>%s</article>', '<div class="content no-sidebar"><article>%s</article></div>',
    '<article class="post comments-open">%s</article>', '<div class="widget"><article>%s</article></div>',
    '<form id=search><main id="share">%s</main></form>'])
def test_names_around_an_article_do_not_hide_it(around):
    page = around % "<p>The first part.<p>The second part." + '<div class="comments"><article>A reader says a lot here.</article></div>'
    assert main_text.extract_main_text(page, main_text.example_tree()) == "The first part. The second part."


@pytest.mark.parametrize("comments", ['id="comment-12"', 'class="user-comments"', 'id=comments', 'class="comment-body x"', 'id="respond"'])
def test_reader_comments_are_left_out(comments):
    """Comments made up for this test, inside and behind the article."""
    said = f"<div {comments}><p>{'A reader says a lot here. ' * 9}</p></div>"
    for page in (f"<article><h1>Title</h1><p>The text.</p>{said}<p>The end.</article>", f"<article><h1>Title</h1><p>The text.<p>The end.</article>{said}"):
        assert main_text.extract_main_text(page, main_text.example_tree()) == "Title The text. The end."


@pytest.mark.parametrize("start, end", [
    ('<div id="content">', "</div>"), ('<div class="post no-comments">', "</div>"), ("<table><tr><td>", "</table>"), ("<div><section>", "</section></div>"),
    ('<div id="page"><div class="links"><a href="/">Home</a></div><div>', "</div></div>")])
@pytest.mark.parametrize("apart", [False, True])
def test_pages_without_an_article_keep_all_their_text(start, end, apart):
    parts = ["How to plant a tree", "Dig a hole that is twice as wide as the roots and just as deep. " * 4, "You need", "a spade", "some water",
             "Water it well, every day of the first week, and once a week in dry summers after that. " * 3, "Good luck!"]
    tags = ["div"] * 7 if apart else ["h1", "p", "p", "li", "li", "p", "p"]
    text = "".join(f"<{t}>{p}</{t}>" for t, p in zip(tags, parts))
    menu = "<ul>" + "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(5)) + "</ul>"
    page = f"<body>{menu}{start}{text}{end}<div>{menu}</div><p>All rights reserved</p></body>"
    assert main_text.extract_main_text(page, main_text.example_tree()) == " ".join(" ".join(parts).split())


def test_deep_nesting_takes_linear_time():
    from time import process_time
    tree, took = main_text.example_tree(), []
    for depth in (20_000, 80_000):
        page = "<div>" * depth + "<p>The only text of this page lies deep inside of it." + "</div>" * depth
        begin = process_time()
        assert main_text.extract_main_text(page, tree).startswith("The only text")
        took.append(process_time() - begin)
    assert took[1] < 10 * took[0]


@pytest.mark.parametrize("before", [
    '<svg class="icon"/>', "<button>Menu", "<select><option>One<option>Two", "<canvas>None", "<noscript>Off", "<template>Row",
    "<template><template><p>Row</p></template><p>Row</p></template>", "<button><div>Menu</div></button>"])
def test_skipped_elements_end_before_the_article(before):
    page = f"{before}<article><p>The first part.<p>The second part.</article><svg><text>x</text></svg><button>Go</button>"
    assert main_text.extract_main_text(page, main_text.example_tree()) == "The first part. The second part."


def test_article_text_of_sample_pages(spark):
    base = f"{data_root()}/sf0.01"
    found = {r["page_id"]: r["text"] for r in jobs.page_main_text(spark, base).collect()}
    from html import unescape
    for row in spark.read.parquet(f"{base}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        parts = [" ".join(unescape(p).split()) for p in re.split(r"</?(?:p|h1|br)>", article.replace("<b>", "").replace("</b>", ""))]
        assert found[row["page_id"]] == " ".join(p for p in parts if p)


def test_shards_follow_weights_and_move_only_where_weights_change(spark):
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    tree = shards.even_tree(16)
    place = {s.number: (s.region, s.rack, s.number) for s in shards.even_tree(17)}

    def weighted(weights):
        return [shards.Shard(s.region, s.rack, s.number, weights.get(s.number, 1.0)) for s in tree]
    trees = {"a": tree, "grown": shards.even_tree(17), "heavier": weighted({5: 3.0}), "shifted": weighted({4: 0.5, 5: 1.5}),
             "without": tree[:-1]}
    rows = ids.select(*(shards.shard_of(F.col("doc_id"), t).alias(n) for n, t in trees.items())).collect()
    assert all(r["a"] == r["grown"] or r["grown"] == 16 for r in rows)
    # Shards 4 to 7 are one rack: weight that moves inside it moves rows inside it, and only from 4 or into 5.
    assert all(r["a"] == r["shifted"] or place[r["a"]][:2] == place[r["shifted"]][:2] == (0, 1) for r in rows)
    assert all(r["a"] == r["shifted"] or r["a"] == 4 or r["shifted"] == 5 for r in rows)
    assert any(r["a"] != r["shifted"] for r in rows)
    for r in rows:
        # At the first level where the two paths part, the heavier tree leads into the node that grew, the smaller one out.
        for new, old, changed in (("heavier", "a", 5), ("a", "without", 15)):
            parted = next((i for i in range(3) if place[r[new]][i] != place[r[old]][i]), None)
            assert parted is None or place[r[new]][parted] == place[changed][parted]
    counts, heavier = Counter(r["a"] for r in rows), Counter(r["heavier"] for r in rows)
    assert len(counts) == 16 and all(abs(n - 2500) < 250 for n in counts.values())
    assert abs(heavier[5] - 40_000 * 3 / 18) < 400


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 700 if i % 11 else None, "x") for i in range(3000)], "doc_id bigint, range string")
    rows = rows.withColumns({"before": F.lit(1), "at": F.lit("y"), "c0": F.lit(2)})
    placed = shards.place_rows(rows, shards.even_tree(5)).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sum(map(len, slots.values())) == 3000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.place_rows(rows.limit(0), shards.even_tree(5)).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_against_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scores, "RANGE_WORDS", 100)
    draw = random.Random(9)
    texts = [None, "", "only-here"] + [" ".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 30))) for _ in range(80)]
    words = [plain_words(t) for t in texts]

    def grams(w, n):
        return Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    totals = {n: sum((grams(w, n) for w in words), Counter()) for n in range(1, order + 1)}
    found = {r["doc_id"]: r for r in lm_scores.lm_scores(docs_of(spark, texts).repartition(3), order=order).collect()}
    corpus = sum(map(len, words))
    for doc_id, own in enumerate(words):
        def others(gram):
            return totals[len(gram)][gram] - grams(own, len(gram))[gram]
        score = 0.0
        for i in range(len(own)):
            n, factor = min(order, i + 1), 1.0
            while n > 1 and others(tuple(own[i - n + 1:i + 1])) == 0:
                n, factor = n - 1, factor * 0.4
            gram = tuple(own[i - n + 1:i + 1])
            below = others(gram[:-1]) if n > 1 else max(1, corpus - len(own))
            score += math.log(factor * max(1, others(gram)) / below)
        assert found[doc_id]["n_words"] == len(own)
        assert found[doc_id]["log_score"] == pytest.approx(score)
        assert (found[doc_id]["per_word"] is None) == (not own)
    assert lm_scores.lm_scores(docs_of(spark, [])).count() == 0


def test_sorted_hashes_take_fewer_bytes_than_they_have():
    hashes = np.unique(np.random.default_rng(3).integers(0, 2**64, 500_000, dtype=np.uint64))
    packed = lm_scores._pack_steps(hashes)
    assert (lm_scores._unpack_steps(packed) == hashes).all()
    assert len(packed) < 0.8 * hashes.nbytes


def test_document_scores_use_two_words_of_context(spark, tmp_path):
    docs_of(spark, ["a b c", "a b c", "x b d", "x b d"]).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.language_model_scores(spark, str(tmp_path)).collect()
    assert [r["log_score"] for r in found] == pytest.approx([math.log(1 / 9)] * 4)
