"""Scores by leaf masks against generated conditions and a walk of the trees."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from agrospark.operators import scoring
from agrospark.operators.leaf_masks import can_mask
from agrospark.operators.scoring import Ensemble, Node
from agrospark.plans import models
from agrospark.sources.tables import read_table
from tests.frames import assert_same_rows

VALUES = [None, float("nan"), float("inf"), -1e300, *(i / 4 for i in range(-12, 13))]


def grown(draw: random.Random, depth: int, features: int) -> dict[int, Node]:
    """A made-up tree with thresholds that values hit exactly."""
    tree: dict[int, Node] = {}

    def grow(level: int) -> int:
        own = len(tree)
        tree[own] = Node(own, True, leaf_value=draw.uniform(-1, 1))
        if level < depth and draw.random() < 0.9:
            node = Node(own, False, feature=draw.randrange(features), threshold=draw.randint(-12, 12) / 4)
            tree[own] = node
            node.left, node.right = grow(level + 1), grow(level + 1)
            node.missing = draw.choice([node.left, node.right])
        return own

    grow(0)
    return tree


def ensemble(draw: random.Random, trees: int, depth: int, comparison: str) -> Ensemble:
    return Ensemble("made_up", 1, "identity", 0.25, comparison, ["a", "b", "c"], [0.0, 0.5, 0.0], [1.0, 2.0, 1.0],
                    {t: grown(draw, depth, 3) for t in range(trees)})


def walked(ens: Ensemble, row) -> float:
    z = [None if row[f] is None else (row[f] - m) / s for f, m, s in zip(ens.features, ens.mean, ens.scale)]
    total = ens.base_margin
    for t in sorted(ens.trees):
        n = ens.trees[t][0]
        while not n.is_leaf:
            x = z[n.feature]
            low = x is not None and (x <= n.threshold if ens.comparison == "<=" else x < n.threshold)
            n = ens.trees[t][n.missing if x is None else n.left if low else n.right]
        total += n.leaf_value
    return total


@pytest.mark.parametrize("comparison", ["<", "<="])
def test_large_models_equal_the_tree_walk(spark, comparison):
    draw = random.Random(7)
    large, small = ensemble(draw, 100, 6, comparison), ensemble(draw, 3, 2, comparison)
    assert can_mask(large) and scoring.node_count(large) > scoring.GENERATED_NODES
    rows = [tuple(draw.choice(VALUES) for _ in range(3)) for _ in range(2000)]
    days = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    plan = scoring.with_margins(days, {"one": large, "two": small})
    assert "ArrowEvalPython" in plan._jdf.queryExecution().executedPlan().toString()
    for r in plan.collect():
        assert (r["one"], r["two"]) == (walked(large, r), walked(small, r))


def test_stored_models_score_alike_both_ways(spark, sf001, monkeypatch):
    days = read_table(spark, sf001, "labelled_days")
    generated = scoring.predict_irrigation(days, *models.bundle_version(spark, sf001)).toPandas()
    monkeypatch.setattr(scoring, "GENERATED_NODES", 0)
    assert_same_rows(scoring.predict_irrigation(days, *models.bundle_version(spark, sf001)), generated, rel=0, abs_tol=0)


def test_models_share_scans(spark, sf001):
    plan = models.ensemble_scoring(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2  # four stored models


def test_deep_trees_keep_their_conditions(spark):
    deep = ensemble(random.Random(1), 1, 9, "<")
    assert not can_mask(deep)
    row = spark.createDataFrame([(0.5, 0.5, 0.5)], "a double, b double, c double")
    assert scoring.with_margin(row, deep, "m").select(F.col("m")).first()[0] == walked(deep, {"a": 0.5, "b": 0.5, "c": 0.5})
