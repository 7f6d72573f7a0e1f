"""Secret scans with a trigram inverted index, in DataFrame functions only."""

from __future__ import annotations

import re._constants as parts
import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrospark.llm.common import join_measured
from agrospark.session import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Shorter runs never pass, so they needn't match.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Alternatives followed through a pattern before it counts as having no fixed text there.
_MOST_TEXTS = 64


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """The trigrams, in lower case, that every match of a pattern contains.

    The result is a conjunction; each member is a set of alternatives, and each alternative a set of trigrams
    that occur together. An empty list means that the pattern has no mandatory trigram.
    """
    query: list[set[frozenset[str]]] = []

    def end(texts: set[str]) -> None:
        found = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}
        if frozenset() not in found:
            query.append(found)

    def follow(nodes, texts: set[str]) -> set[str]:
        """All texts that the nodes add to ``texts``; after a node of open content, texts start anew."""
        for kind, value in nodes:
            if kind is parts.LITERAL:
                texts = {t + chr(value).lower() for t in texts}
                continue
            if kind is parts.SUBPATTERN:
                texts = follow(value[3], texts)
                continue
            if kind is parts.BRANCH and all(k is parts.LITERAL or _optional_letter(k, v) for b in value[1] for k, v in b):
                grown = set().union(*(follow(b, texts) for b in value[1]))
            elif _optional_letter(kind, value):
                grown = texts | follow(value[2], texts)
            else:
                grown = set()
            if grown and len(grown) <= _MOST_TEXTS:
                texts = grown
            else:
                end(texts)
                texts = {""}
        return texts

    end(follow(regex_parser.parse(pattern), {""}))
    return query


def _optional_letter(kind, value) -> bool:
    return kind is parts.MAX_REPEAT and value[:2] == (0, 1) and all(k is parts.LITERAL for k, _ in value[2])


def _postings(texts: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index: one row (gram, doc_id) for each of the trigrams that a text contains."""
    lower = F.lower("text")
    present = F.array_compact(F.array(*(F.when(F.contains(lower, F.lit(g)), F.lit(i)) for i, g in enumerate(grams))))
    return texts.select("doc_id", F.explode(present).alias("gram"))


def _candidates(texts: DataFrame, queries: dict[str, list[set[frozenset[str]]]]) -> DataFrame:
    """Ids of texts that can match, with one boolean column for each rule's trigram query."""
    grams = sorted({g for q in queries.values() for any_of in q for all_of in any_of for g in all_of})
    index = materialize(_postings(texts.where("doc_id is not null"), grams).distinct())
    number = {g: i for i, g in enumerate(grams)}

    def met(query: list[set[frozenset[str]]]) -> Column:
        def has_all(all_of: frozenset[str]) -> Column:
            return reduce(Column.__and__, (F.max(F.col("gram") == number[g]) for g in sorted(all_of)))
        return reduce(Column.__and__, (reduce(Column.__or__, map(has_all, sorted(any_of, key=sorted))) for any_of in query))

    hits = index.groupBy("doc_id").agg(*(met(q).alias(f"may_{kind}") for kind, q in queries.items()))
    return hits.where(reduce(Column.__or__, (F.col(f"may_{kind}") for kind in queries)))


def _spans(rule: Rule, order: int) -> Column:
    """Passing matches from the columns of matches and of texts between them, in order of start."""
    zipped = F.arrays_zip(F.col(f"match_{rule.kind}").alias("match"), F.col(f"gap_{rule.kind}").alias("gap"),
                          F.col(f"value_{rule.kind}").alias("value"))
    span = "array<struct<start:bigint,rule:int,end:bigint>>"
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(span).alias("found"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["match"])
        new = F.array(F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"))).cast(span)
        passes = F.char_length(x["value"]) >= rule.least
        return F.struct(end.cast("bigint").alias("at"),
                        F.when(passes, F.concat(done["found"], new)).otherwise(done["found"]).alias("found"))
    return F.aggregate(F.filter(zipped, lambda x: x["match"].isNotNull()), begin, step, lambda done: done["found"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find all leftmost non-overlapping matches of each rule in whole texts.

    The mandatory trigrams of the rules are looked up in an inverted index of the texts; only texts whose
    postings meet a rule's query are searched with its pattern. Rules without mandatory trigrams search every text.

    Returns one row per input row: doc_id and secrets, an array of (start, rule, end) with code-point
    offsets, end exclusive, and the rule's position in ``rules``, sorted by start, then rule. Null text counts as
    empty. Rows without an id are not in the index and are searched with every rule; texts that share an id
    are searched if one of them qualifies. Other columns are not read.
    """
    texts = docs.select(docs[id_col].cast("bigint").alias("doc_id"),
                        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    found = join_measured(texts, materialize(_candidates(texts, queries)), "doc_id", "left") if queries else texts
    columns = {}
    for rule in rules:
        may = F.col("doc_id").isNull() | F.col(f"may_{rule.kind}") if f"may_{rule.kind}" in found.columns else F.lit(True)
        hit = may & F.col("text").rlike(rule.pattern)
        pattern = F.lit(rule.pattern)
        columns[f"match_{rule.kind}"] = F.when(hit, F.regexp_extract_all("text", pattern, F.lit(0)))
        columns[f"value_{rule.kind}"] = F.when(hit, F.regexp_extract_all("text", pattern, F.lit(rule.group)))
        columns[f"gap_{rule.kind}"] = F.when(hit, F.split("text", rule.pattern, -1))
    matched = found.select("doc_id", *(c.alias(name) for name, c in columns.items()))
    none = F.array().cast("array<struct<start:bigint,rule:int,end:bigint>>")
    return matched.select("doc_id", F.array_sort(F.concat(
        *(F.coalesce(_spans(r, i), none) for i, r in enumerate(rules)))).alias("secrets"))
