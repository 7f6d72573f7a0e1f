"""Second-order boosted trees on histograms, with a learned branch for missing values.

Rows are packed into blocks of some thousand, dealt evenly over the cores once. Each level of a tree takes one pass:
tasks add up gradients and curvatures per open node, feature and value range, Spark sums these small tables, and the
splits are chosen from the sums. The margins of all rows are kept in memory from tree to tree, so each tree is applied once.
"""

from __future__ import annotations

import math
import random
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.operators.scoring import Ensemble, Node
from agrospark.operators.training import even_parts
from agrospark.schema import FEATURES
from agrospark.session import materialize

# Gradients are summed as whole multiples of 1 / UNITS, so the order of summing can't change a tree.
UNITS = 2**20
# Trees after which the margins of all rows are stored anew, so that a lost executor costs few trees.
STORED_TREES = 10
# Tasks that add up the sums of all blocks; their number of rows depends on the trees, not on the table.
SUM_TASKS = 4
_SUMS = "node int, feature int, bin int, slope bigint, curve bigint"
# Each field holds the values of all rows of a block: value ranges by feature, labels, draws and margins.
_BLOCKS = "bins binary, label binary, draw binary, margin binary"


@dataclass(frozen=True)
class BoostParams:
    """``ridge`` shrinks leaves with little weight; a branch needs a curvature of at least ``least_curve``."""

    n_trees: int = 40
    max_depth: int = 4
    learning_rate: float = 0.2
    subsample: float = 0.8
    colsample: float = 0.8
    ridge: float = 1.0
    least_curve: float = 1.0
    bins: int = 64
    seed: int = 42


@dataclass
class _Tree:
    """A tree over value ranges: a row goes left when its range is at most ``cut``, missing values by ``gap_left``."""

    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    gap_left: list[bool] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add_leaf(self, value: float) -> int:
        here = len(self.value)
        for column, x in ((self.feature, 0), (self.cut, 0), (self.gap_left, False), (self.left, here), (self.right, here),
                          (self.value, value)):
            column.append(x)
        return here

    def reached(self, bins: np.ndarray, depth: int, width: int) -> np.ndarray:
        """The node each row is in after ``depth`` splits; a leaf leads to itself. ``bins`` has a line per feature."""
        feature, cut, gap_left, left, right = (np.array(c)[:, None] for c in (self.feature, self.cut, self.gap_left, self.left, self.right))
        own = np.arange(width)
        following = np.where(np.where(own == 0, gap_left, own <= cut), left, right).ravel()
        line, rows = feature.ravel() * bins.shape[1], np.arange(bins.shape[1])
        node = np.zeros(len(rows), np.int64)
        for _ in range(depth):
            node = following[node * width + bins.ravel()[line[node] + rows]]
        return node


def _to_blocks(cuts: list[np.ndarray], base: float):
    """Value ranges from 1, in ascending order; 0 for null, and the last one for values that are below no threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for i, edges in enumerate(cuts):
                values = batch[f"x{i}"].fill_null(0.0).to_numpy()
                own = np.where(values < sys.float_info.max, np.searchsorted(edges, values, "right") + 1, len(edges) + 2)
                lines.append(np.where(batch[f"x{i}"].is_null().to_numpy(zero_copy_only=False), 0, own))
            yield _packed(np.stack(lines).astype(np.int16), batch["label"].to_numpy(), batch["draw"].to_numpy(),
                          np.full(batch.num_rows, base))
    return run


def _packed(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns], ["bins", "label", "draw", "margin"])


def _unpacked(batches: Iterator[pa.RecordBatch], features: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Value ranges, labels, draws and margins of each block."""
    for batch in batches:
        for block in zip(*batch.columns):
            bins, label, draw, margin = (np.frombuffer(c.as_buffer(), kind) for c, kind in zip(
                block, (np.int16, np.float64, np.uint64, np.float64)))
            yield bins.reshape(features, -1), label, draw, margin


def _add_margins(features: int, tree: _Tree, p: BoostParams):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, label, draw, margin in _unpacked(batches, features):
            yield _packed(bins, label, draw, margin + np.array(tree.value)[tree.reached(bins, p.max_depth, p.bins + 3)])
    return run


def _level_sums(features: int, allowed: list[int], tree: _Tree, opened: list[int], depth: int, link: str, number: int,
                p: BoostParams):
    """Slopes and curvatures of the loss per open node, allowed feature and value range."""
    width = p.bins + 3
    place = np.full(len(tree.value), -1)
    place[opened] = np.arange(len(opened))
    mark = np.uint64(random.Random(f"{p.seed} rows {number}").getrandbits(64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, features, len(opened) * width), np.int64)
        for bins, label, draw, margin in _unpacked(batches, features):
            draw = (draw ^ mark) * np.uint64(0x9E3779B97F4A7C15)
            slot = place[tree.reached(bins, depth, width)]
            used = np.flatnonzero((slot >= 0) & ((draw ^ draw >> np.uint64(32)) % np.uint64(1 << 20) < p.subsample * (1 << 20)))
            slot, label, margin = slot[used] * width, label[used], margin[used]
            if link == "logistic":
                chance = 1 / (1 + np.exp(-margin))
                slope, curve = chance - label, chance * (1 - chance)
            else:
                slope, curve = margin - label, np.ones(len(label))
            parts = [np.rint(part * UNITS) for part in (slope, curve)]
            for i in allowed:
                at = slot + bins[i][used]
                for total, part in zip(sums, parts):
                    total[i] += np.bincount(at, part, len(opened) * width).astype(np.int64)
        feature, at = np.nonzero(sums[1])
        yield pa.record_batch([pa.array(at // width, pa.int32()), pa.array(feature, pa.int32()), pa.array(at % width, pa.int32()),
                               pa.array(sums[0][feature, at]), pa.array(sums[1][feature, at])],
                              ["node", "feature", "bin", "slope", "curve"])
    return run


def _best_split(sums: np.ndarray, allowed: list[int], cuts: list[np.ndarray], p: BoostParams):
    """(gain, feature, cut, gap left, left sums, right sums) of the split that lowers the loss most; None if none does.

    Missing values are tried on both sides; where a node has none, the heavier side takes those to come.
    """
    def worth(side: np.ndarray) -> np.ndarray:
        return side[..., 0] ** 2 / (side[..., 1] + p.ridge)

    best = None
    for i in allowed:
        total, gap = sums[i].sum(axis=0), sums[i][0]
        below = np.cumsum(sums[i][1:len(cuts[i]) + 2], axis=0)
        for gap_left in (True, False):
            left = below + gap if gap_left else below
            right = total - left
            gain = worth(left) + worth(right) - worth(total)
            gain[(left[:, 1] < p.least_curve) | (right[:, 1] < p.least_curve)] = -math.inf
            k = int(np.argmax(gain))
            if gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
                best = (gain[k], i, k + 1, gap_left if gap[1] else left[k][1] >= right[k][1], left[k], right[k])
    return best


def _grow(blocks: DataFrame, number: int, link: str, cuts: list[np.ndarray], p: BoostParams) -> _Tree:
    """One tree, level by level."""
    draw = random.Random(f"{p.seed} columns {number}")
    allowed = sorted(draw.sample(range(len(cuts)), max(1, math.ceil(p.colsample * len(cuts)))))
    tree = _Tree()
    opened = [tree.add_leaf(0.0)]
    for depth in range(p.max_depth):
        found = (blocks.mapInArrow(_level_sums(len(cuts), allowed, tree, opened, depth, link, number, p), _SUMS)
                 .repartition(SUM_TASKS, "node", "feature", "bin").groupBy("node", "feature", "bin").agg(F.sum("slope"), F.sum("curve")))
        sums = np.zeros((len(opened), len(cuts), p.bins + 3, 2))
        # Nodes x features x value ranges at most, whatever the number of rows.
        for node, feature, own, slope, curve in found.collect():
            sums[node, feature, own] = slope / UNITS, curve / UNITS
        grown = []
        for node, own in zip(opened, sums):
            if best := _best_split(own, allowed, cuts, p):
                _, tree.feature[node], tree.cut[node], tree.gap_left[node], *sides = best
                tree.left[node], tree.right[node] = (
                    tree.add_leaf(float(-p.learning_rate * slope / (curve + p.ridge))) for slope, curve in sides)
                grown += [tree.left[node], tree.right[node]]
        opened = grown
        if not opened:
            break
    return tree


def _nodes(tree: _Tree, cuts: list[np.ndarray]) -> dict[int, Node]:
    """The tree with real thresholds, its nodes numbered in pre-order."""
    made: dict[int, Node] = {}

    def add(at: int) -> int:
        node = made[len(made)] = Node(node_id=len(made), is_leaf=tree.left[at] == at)
        if node.is_leaf:
            node.leaf_value = tree.value[at]
            return node.node_id
        edges = cuts[tree.feature[at]]
        node.feature = tree.feature[at]
        # Behind the last edge, a split parts missing values from all others.
        node.threshold = float(edges[tree.cut[at] - 1]) if tree.cut[at] <= len(edges) else sys.float_info.max
        node.left, node.right = add(tree.left[at]), add(tree.right[at])
        node.missing = node.left if tree.gap_left[at] else node.right
        return node.node_id

    add(0)
    return made


def fit_boosted_trees(df: DataFrame, label: str, link: str, features: Sequence[str] = FEATURES,
                      p: BoostParams = BoostParams()) -> Ensemble:
    """Boosted trees for a 0/1 label (``link`` 'logistic') or a number ('identity').

    Features may be null: each split learns from the data which branch missing values take. Rows with a null
    label are left out. Trees depend on the rows and the seed, not on partitions, up to the approximate quantiles
    that bound the value ranges. Raises a ValueError without any labelled row.
    """
    if link not in ("logistic", "identity"):
        raise ValueError("link must be 'logistic' or 'identity'")
    numbers = materialize(df.where(F.col(label).isNotNull()).select(
        *(F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)), F.col(label).cast("double").alias("label"))
        .withColumn("draw", F.xxhash64("*")))
    mean, number_of_rows = numbers.agg(F.avg("label"), F.count("label")).first()
    if mean is None:
        raise ValueError(f"no row has a value of {label}")
    chance = min(max(mean, 1e-6), 1 - 1e-6)
    base = math.log(chance / (1 - chance)) if link == "logistic" else mean
    quantiles = numbers.approxQuantile([f"x{i}" for i in range(len(features))], [i / p.bins for i in range(p.bins + 1)], 0.002)
    cuts = [np.unique(q)[1:] for q in quantiles]
    blocks = materialize(numbers.mapInArrow(_to_blocks(cuts, base), _BLOCKS).repartition(even_parts(df.sparkSession, number_of_rows)))
    grown: list[_Tree] = []
    for number in range(p.n_trees):
        before = blocks
        if grown:
            blocks = before.mapInArrow(_add_margins(len(cuts), grown[-1], p), _BLOCKS)
            blocks = blocks.persist() if number % STORED_TREES else materialize(blocks)
        grown.append(_grow(blocks, number, link, cuts, p))
        if before is not blocks:
            before.unpersist()
    blocks.unpersist()
    return Ensemble(model=label, version=0, link=link, base_margin=base, comparison="<", features=list(features),
                    mean=[0.0] * len(features), scale=[1.0] * len(features),
                    trees={i: _nodes(t, cuts) for i, t in enumerate(grown)})

