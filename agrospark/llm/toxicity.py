"""Toxic passages as maximum-scoring segments of word log-odds, with extreme-value calibration."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.llm.common import id_and_text, join_measured
from agrospark.session import materialize

MOST_LABELLED = 20_000   # labelled texts a model is fitted on, the first by hash of their id
STEMS = (4, 5, 6)        # word beginnings that are scored like words, for inflected and unseen forms
PRIOR = 5.0              # weight of the Dirichlet prior, in texts
LEAST_TEXTS = 3          # toxic texts a word or stem has to occur in
LEAST_ODDS = 1.0         # log-odds below this count as neutral
STEP = 0.25              # what every word takes off a segment
SIGNIFICANT = 0.05       # expected chance segments of a clean text below which a segment is reported
_WORD = re.compile(r"[^\W\d_]+")
_MOST_CACHED = 150_000


def _keys(word: str) -> set[str]:
    """The word itself and its stems; a mark keeps both apart."""
    return {word, *(word[:n] + "*" for n in STEMS if len(word) >= n)}


def maximal_segments(places: list[int], scores: list[float], step: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text in time linear in its scored words.

    ``places`` are the positions of words with a positive score, all others score -step. Each result is (first
    word, last word, score); segments do not overlap, and none can be lengthened or cut to score higher.
    """
    # First and last word, sum before and after, and place of the nearest earlier segment that starts lower.
    stack: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, score in zip(places, scores):
        total -= step * (place - at)
        first, left = place, total
        total += score - step
        at = place + 1
        # Only a segment that starts lower can begin a longer one; the links pass over all others.
        k = len(stack) - 1
        while k >= 0 and stack[k][2] >= left:
            k = stack[k][4]
        while k >= 0 and stack[k][3] < total:
            first, _, left, _, lower = stack[k]
            del stack[k:]
            k = lower
        stack.append((first, place, left, total, k))
    return [(a, b, right - left) for a, b, left, right, _ in stack if right > left]


@dataclass
class ToxicityModel:
    """Texts with each word or stem (toxic, all), the labelled totals, and the calibration."""

    counts: dict[str, tuple[int, int]]
    toxic: int
    texts: int
    rate: float = 1.0        # decay of the chance of a segment with its score
    chance: float = 0.01     # chance segments per word at score 0
    weights: tuple[float, float] = (-3.0, 1.0)
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def odds(self, word: str, left_out: int | None = None) -> float:
        """Highest log-odds of the word and its stems under the Dirichlet prior; 0 if neutral.

        ``left_out`` is the label of a text whose own counts are to be taken away.
        """
        base = (self.toxic + 0.5) / (self.texts + 1)
        best = 0.0
        for key in _keys(word):
            if key in self.counts:
                toxic, texts = self.counts[key]
                if left_out is not None:
                    toxic, texts = toxic - left_out, texts - 1
                if toxic >= LEAST_TEXTS:
                    share = (toxic + PRIOR * base) / (texts + PRIOR)
                    best = max(best, math.log(share / (1 - share)) - math.log(base / (1 - base)))
        return best if best >= LEAST_ODDS else 0.0

    def segments(self, text: str, left_out: int | None = None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and all maximal segments."""
        words = _WORD.findall(text.lower())
        known = self._known if left_out is None else {}
        if len(known) > _MOST_CACHED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.odds(word, left_out)
        odds = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
        places = np.flatnonzero(odds).tolist()
        # The odds are learnt from texts, not occurrences: a word repeated in a text says little more.
        seen = Counter()
        scores = []
        for place in places:
            seen[words[place]] += 1
            scores.append(odds[place] / seen[words[place]] ** 2)
        return len(words), maximal_segments(places, scores, STEP)

    def significance(self, words: int, score: float) -> float:
        """-log of the number of chance segments of this score expected in a clean text."""
        return self.rate * score - math.log(self.chance * max(words, 1))

    def evidence(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        """Joint significance of a text's segments, on a logarithmic scale."""
        return math.log1p(sum(max(0.0, self.significance(words, s)) for *_, s in segments))

    def probability(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        return 1 / (1 + math.exp(-self.weights[0] - self.weights[1] * self.evidence(words, segments)))


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, texts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            keys = set().union(*map(_keys, set(_WORD.findall(text.as_py().lower()))))
            texts.update(keys)
            if label:
                toxic.update(keys)
    yield pa.record_batch([pa.array(texts.keys(), pa.string()), pa.array([toxic[k] for k in texts], pa.int64()),
                           pa.array(texts.values(), pa.int64())], ["key", "toxic", "texts"])


def _sample_segments(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_pylist()
            found = [model.segments(t.as_py(), y) for t, y in zip(batch["text"], labels)]
            yield pa.record_batch([pa.array(labels, pa.int64()), pa.array([n for n, _ in found], pa.int64()),
                                   pa.array([[s for *_, s in x] for _, x in found], pa.list_(pa.float64()))],
                                  ["label", "words", "scores"])
    return run


def _fit_weights(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value, with a weak prior that keeps separable data finite."""
    design = np.stack([np.ones(len(x)), x], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        weights += np.clip(move, -2, 2)
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn word log-odds and calibrate segment scores on at most ``most`` labelled texts.

    Chance segments of clean texts follow an extreme-value law: their expected number is chance * words *
    exp(-rate * score). Both numbers are fitted on clean texts, each scored without its own counts. Rows with a
    null id or label are left out. Without labelled texts every text scores below 0.5.
    """
    chosen = materialize(labels.select(labels[id_col].cast("bigint").alias("doc_id"),
                                       labels[label_col].cast("bigint").alias("label"))
                         .dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = materialize(join_measured(id_and_text(docs, id_col, text_col), chosen, "doc_id"))
    total = sample.agg(F.sum("label"), F.count("*")).first()
    counts = (sample.mapInArrow(_count_keys, "key string, toxic bigint, texts bigint").groupBy("key")
              .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
              # Others can't reach LEAST_ODDS, whichever text is left out.
              .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * total[1] > 1.5 * F.col("texts") * (total[0] or 0))))
    model = ToxicityModel({r["key"]: (r["toxic"], r["texts"]) for r in counts.collect()}, total[0] or 0, total[1])
    if not model.toxic or model.toxic == model.texts:
        return model
    rows = sample.mapInArrow(_sample_segments(model), "label bigint, words bigint, scores array<double>").collect()
    clean = [r for r in rows if not r["label"]]
    chance = [s for r in clean for s in r["scores"]]
    words = sum(r["words"] for r in clean)
    model.rate = min(3.0, (len(chance) + 1) / (sum(chance) + 1))
    model.chance = (len(chance) + 1) / (words + 1)
    seen = [model.evidence(r["words"], [(0, 0, s) for s in r["scores"]]) for r in rows]
    model.weights = _fit_weights(np.array(seen), np.array([r["label"] for r in rows], float))
    return model


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            scores, passages = [], []
            for value in batch["text"]:
                words, segments = model.segments(value.as_py())
                scores.append(model.probability(words, segments))
                passages.append([{"first_word": a, "last_word": b, "score": s} for a, b, s in segments
                                 if model.significance(words, s) > -math.log(SIGNIFICANT)])
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(passages, kind)],
                                  ["doc_id", "toxicity", "passages"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: doc_id, toxicity (0 to 1) and passages (first_word, last_word, score).

    A text's words are scanned once for all maximal-scoring segments; their joint significance gives the
    toxicity. One row per input row; null counts as empty text, which scores like a text without toxic words.
    Null and repeated ids are passed on. Other columns are not read.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _score(model), "doc_id bigint, toxicity double, "
        "passages array<struct<first_word:bigint,last_word:bigint,score:double>>")


def _clean_rows(model: ToxicityModel, text_at: int, limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [model.probability(*model.segments(t.as_py() or "")) < limit for t in batch.column(text_at)]
            yield batch.filter(pa.array(kept, pa.bool_()))
    return run


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text has a toxicity below ``limit``."""
    return docs.mapInArrow(_clean_rows(model, docs.columns.index(text_col), limit), docs.schema)
