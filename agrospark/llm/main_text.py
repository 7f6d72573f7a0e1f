"""Main text of web pages: flat text blocks classified by a small decision tree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      |<(script|style|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)
      |<(/?)([a-z][a-z0-9]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>
      |<[a-z/!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
# Left out up to their end tag or, without one, up to the next block-level tag.
_SKIPPED = set("noscript template svg select button canvas".split())
_SKIPPED_TAG = re.compile(rf"""<(/?)({"|".join(sorted(_SKIPPED))})\b((?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.I)
_BLOCK_TAG = re.compile(
    r"</?(?:address|article|aside|blockquote|body|center|details|dd|dialog|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|"
    r"header|hr|html|li|main|menu|nav|ol|p|pre|section|table|tbody|td|tfoot|th|thead|tr|ul)\b", re.I)
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_ARTICLE = {"article", "main"}
_BESIDE = set("nav header footer aside form menu dialog".split())
_CONTAINERS = {"div", "section", "td"}
_SCOPES = _ARTICLE | _BESIDE | _CONTAINERS | {"ul", "ol", "table", "body"}
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")
# Whole names in class, id and role attributes of parts beside the article; "has-sidebar" is none.
_BESIDE_NAME = re.compile(
    r"""(?:(?:site|page|main|top|bottom|left|right|primary|secondary|cookie|ad)[-_])?
    (?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|login|menu|nav|navbar|
    navigation|newsletter|notices?|popup|promo\w*|related|search|share|sidebar|signup|social|sponsor\w*|subscribe|widget)
    (?:[-_](?:area|bar|box|buttons?|container|form|links?|list|menu|posts|section|wrapper))?
    |(?!(?:has|hide|no|with|without)[-_])(?:[a-z]+[-_])*(?:comments?|replies|reply|respond|reactions)(?:[-_](?:\d+|[a-z]*body|area|author|content|form|
    item|list|meta|section|text|thread|title|wrapper))*""", re.I | re.X)

# Labelled example pages, made up: a block is place, words, then L if all its words are links, + if it is main text.
# Places: a article, b beside it (menu, footer, advert, ...), c the container that holds most text of a page, n none of these.
EXAMPLES = """
b6L b12 a9+ a60+ a1+ a45+ a80+ b14
b30L b5L a4+ a2+ a110+ a6L+ a70+ b9 b40L
b3L a70+ a1+ b25 b60 b90
b8L b70 a8+ a3+ b12 b5
b6L b80 b100 a30+ a12L+ a1+ b20L
n7L n4L n9+ n60+ n45+ n12+ n80+ n3L n10
n30L n8 n3L n70+ n90+ n14+ n65+ n6 n20L
n5L n120+ n8+ n100+ n7L n9L
n9L n9L n12 n10L n6L n8
n3L n2 n5L n6+ n55+ n40+ n4L n3
n50L n40L n60+ n75+ n30L
b9L n10+ n70+ n50+ n8+ n90+ b60 b8L
n7L n4L c3+ c60+ c5+ c4+ c7+ c45+ c2+ n3L n10
n5L n8 c6+ c30+ c3+ c12+ n9L
c5L c4L c7L c8+ c70+ c4+ c6+ c50+ c3+ c5L c4L c3L
b4L c2+ c1+ c90+ c1+ c40+ c5L+ c80+ c4+ b20 n5
n9 c9+ c15+ c25+ c7+ c6+ n6 n4L
b5L c5+ c5+ c4+ b6
n12 c3L c2L c30+ c9+ n60 n3L
a3+
b5L b8 a1+ b9
a2+ a4L+ a1+
b70 a1+ b80
b6L b40 a3+ a2+ b50
n70+
n3
b4
"""


class Block(NamedTuple):
    """Text between two block-level tags.

    Place is 1 inside an article, -1 in a part beside it, 0.5 in the container that holds most of a page's other text, else 0.
    """

    text: str
    words: int
    linked: int
    place: float


def _named_beside(attributes: str) -> bool:
    """Whether a class, id or role names a part beside the article."""
    return any(_BESIDE_NAME.fullmatch(name) for key, *values in _ATTRIBUTE.findall(attributes)
               if key.lower() in ("class", "id", "role") for name in "".join(values).split())


def _skipped_ends(html: str) -> dict[int, int]:
    """Where skipped elements with an end tag end, by the end of their start tag."""
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = {name: [] for name in _SKIPPED}
    for tag in _SKIPPED_TAG.finditer(html):
        starts = started[tag[2].lower()]
        if not tag[1]:
            if not _is_empty(tag[2].lower(), tag[3]):
                starts.append(tag.end())
        elif starts:
            ends[starts.pop()] = tag.end()
    return ends


def _is_empty(name: str, attributes: str) -> bool:
    return name == "svg" and attributes.endswith("/")


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space joined."""
    blocks: list[Block] = []
    containers: list[int] = []  # of each block
    parents = [0]               # of each container; the page is number 0
    scopes: list[tuple[str, int, int]] = [("", 0, 0)]
    open_at: dict[str, list[int]] = defaultdict(list)
    parts: list[str] = []
    linked = at = 0
    in_link = article_seen = False

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), scopes[-1][1]))
            containers.append(scopes[-1][2])
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = unescape(raw) if "&" in raw else raw
        parts.append(text)
        linked += len(text.split()) if in_link else 0

    skipped_ends = None
    while tag := _MARKUP.search(html, at):
        if tag.start() > at:
            add(html[at:tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name, ends = tag[3].lower(), bool(tag[2])
        if name in _SKIPPED:
            if not ends and not _is_empty(name, tag[4]):
                if skipped_ends is None:
                    skipped_ends = _skipped_ends(html)
                block = None if at in skipped_ends else _BLOCK_TAG.search(html, at)
                at = skipped_ends.get(at, block.start() if block else len(html))
            continue
        if name == "a":
            in_link = not ends
        if name in _INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        in_link = False
        if name not in _SCOPES:
            continue
        if ends:
            if open_at[name]:
                start = open_at[name][-1]
                for open_name, *_ in scopes[start:]:
                    open_at[open_name].pop()
                del scopes[start:]
            continue
        place, container = scopes[-1][1:]
        if name in _ARTICLE:
            # What holds the page's first article is around it, not beside it; later ones there can be comments.
            around = name == "main" or not article_seen and not any(open_at[n] for n in _BESIDE - {"form"})
            if place < 0 and around:
                scopes[:] = [(n, max(p, 0), c) for n, p, c in scopes]
                place = 0
            if place == 0:
                place = 1
                article_seen = True
        elif name in _BESIDE or name != "body" and _named_beside(tag[4]):
            place = -1
        if name in _CONTAINERS:
            parents.append(container)
            container = len(parents) - 1
        open_at[name].append(len(scopes))
        scopes.append((name, place, container))
    if at < len(html):
        add(html[at:])
    close()
    return _in_fullest_container(blocks, containers, parents)


def _in_fullest_container(blocks: list[Block], containers: list[int], parents: list[int]) -> list[Block]:
    """Mark the blocks in the container with most unlinked text; text counts half for the container around its own."""
    text = [0.0] * len(parents)
    for block, own in zip(blocks, containers):
        if block.place == 0:
            text[own] += block.words - block.linked
            text[parents[own]] += (block.words - block.linked) / 2
    fullest = text.index(max(text))
    if fullest == 0:
        return blocks
    inside = [False] * len(parents)
    for i, parent in enumerate(parents):  # containers come after the ones around them
        inside[i] = i == fullest or inside[parent]
    return [b._replace(place=0.5) if b.place == 0 and inside[own] else b for b, own in zip(blocks, containers)]


def block_features(blocks: list[Block]) -> np.ndarray:
    """Per block: place, then words and link density of the block, the one before and the one after."""
    if not blocks:
        return np.zeros((0, 7))
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    places = np.array([[b.place] for b in blocks], float).reshape(-1, 1)
    return np.hstack([places, own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 8):
    """A decision tree by Gini impurity: nested (column, limit, tree up to the limit, tree above it), or a label."""
    if depth == 0 or y.min() == y.max():
        return bool(y.mean() >= 0.5)
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, limit
    if best is None:
        return bool(y.mean() >= 0.5)
    _, column, limit = best
    low = x[:, column] <= limit
    return column, limit, fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=4)
def example_tree(examples: str = EXAMPLES):
    """The tree fitted on labelled example pages."""
    features, labels = [], []
    for page in examples.split("\n"):
        marks = re.findall(r"([abcn])(\d+)(L?)(\+?)", page)
        blocks = [Block("", int(n), int(n) if link else 0, {"a": 1, "b": -1, "c": 0.5, "n": 0}[place]) for place, n, link, _ in marks]
        if blocks:
            features.append(block_features(blocks))
            labels += [bool(main) for *_, main in marks]
    return fit_tree(np.vstack(features), np.array(labels))


def _is_main(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def extract_main_text(html: str, tree) -> str:
    """Blocks that the tree calls main text, in page order, joined by spaces."""
    blocks = text_blocks(html)
    return " ".join(b.text for b, row in zip(blocks, block_features(blocks)) if _is_main(tree, row))


def _extract(tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract_main_text(h.as_py(), tree) for h in batch["html"]], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])
    return run


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              examples: str = EXAMPLES) -> DataFrame:
    """Extract the main text of whole pages: page_id, url, text, n_chars (code points).

    One row per input row. Null and empty pages and pages without main text give empty text; null or
    repeated ids and urls are passed on. Unclosed and cut-off markup is read as far as it goes.
    Other columns are not read.
    """
    raw = pages.select(pages[id_col].cast("bigint").alias("page_id"), pages[url_col].cast("string").alias("url"),
                       F.coalesce(pages[html_col].cast("string"), F.lit("")).alias("html"))
    found = raw.mapInArrow(_extract(example_tree(examples)), "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
