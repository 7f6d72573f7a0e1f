"""Boosted trees that learn a branch for missing values."""

import math

import pytest
from pyspark.sql import functions as F

from agrospark.operators import boosting, training
from agrospark.operators.boosting import BoostParams, fit_boosted_trees
from agrospark.operators.scoring import with_margin

FAST = BoostParams(n_trees=12, max_depth=3, learning_rate=0.4)


def planted(spark, rows=6000):
    """Made-up rows where a missing ``a`` means 1 and one of its four values says nothing; ``b`` decides the rest."""
    hashed = spark.range(rows).select("id", *(F.pmod(F.xxhash64("id", F.lit(s)), F.lit(1000)).alias(s) for s in "abg"))
    gap = F.col("g") < 300
    return hashed.select(F.when(~gap, F.floor(F.col("a") / 250)).cast("double").alias("a"), (F.col("b") / 10).alias("b"),
                         (gap | (F.col("b") > 800)).cast("int").alias("on"),
                         (F.when(gap, 5.0).otherwise(0.0) + F.col("b") / 500).alias("amount"))


def margin_error(rows, model, label):
    scored = with_margin(rows, model, "m")
    wrong = (F.col("m") >= 0).cast("int") != F.col(label) if model.link == "logistic" else F.abs(F.col("m") - F.col(label))
    return scored.agg(F.avg(wrong.cast("double"))).first()[0]


@pytest.mark.parametrize("label,link,limit", [("on", "logistic", 0.02), ("amount", "identity", 0.1)])
def test_gaps_that_carry_a_signal_score_better_than_filled_ones(spark, label, link, limit):
    rows = planted(spark)
    filled = rows.fillna({"a": rows.approxQuantile("a", [0.5], 0.0)[0]})
    with_gaps = margin_error(rows, fit_boosted_trees(rows, label, link, ["a", "b"], FAST), label)
    without = margin_error(filled, fit_boosted_trees(filled, label, link, ["a", "b"], FAST), label)
    assert with_gaps < limit and without > 5 * with_gaps


def test_first_split_is_the_best_of_all(spark):
    data = [(1.0, 0.0), (2.0, 0.0), (3.0, 4.0), (None, 4.0), (5.0, 4.0), (float("nan"), 4.0), (1.0, None)]
    rows = spark.createDataFrame(data, "x double, y double")
    p = BoostParams(n_trees=1, max_depth=1, learning_rate=1.0, subsample=1.0, ridge=0.0)
    model = fit_boosted_trees(rows, "y", "identity", ["x"], p)
    root, low, high = (model.trees[0][i] for i in range(3))
    assert (root.threshold, root.missing, root.left, root.right) == (3.0, 2, 1, 2)
    assert math.isclose(model.base_margin + low.leaf_value, 0.0, abs_tol=1e-5)
    assert math.isclose(model.base_margin + high.leaf_value, 4.0, abs_tol=1e-5)


def test_trees_do_not_depend_on_partitions(spark):
    rows = planted(spark, 500)
    p = BoostParams(n_trees=3, max_depth=2)
    one, many = (fit_boosted_trees(rows.repartition(n), "on", "logistic", ["a", "b"], p) for n in (1, 7))
    assert one.node_rows() == many.node_rows()


def test_all_cores_share_the_rows_and_margins_stay_in_memory(spark, monkeypatch):
    seen = []

    def grow(blocks, *rest, real=boosting._grow):
        seen.append((blocks.is_cached, [r["count"] for r in blocks.groupBy(F.spark_partition_id()).count().collect()]))
        return real(blocks, *rest)

    monkeypatch.setattr(boosting, "_grow", grow)
    monkeypatch.setattr(training, "SPREAD_ROWS", 1000)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 100)
    try:
        fit_boosted_trees(planted(spark, 4000).coalesce(1), "on", "logistic", ["a", "b"], BoostParams(n_trees=3, max_depth=2))
    finally:
        spark.conf.set(size, before)
    assert [kept for kept, _ in seen] == [False, True, True]
    assert all(sorted(parts) == [10, 10, 10, 10] for _, parts in seen)


def test_rows_without_labels_or_values(spark):
    with pytest.raises(ValueError, match="no row"):
        fit_boosted_trees(spark.createDataFrame([(1.0, None)], "x double, y double"), "y", "identity", ["x"])
    empty = spark.createDataFrame([(None, 2.0), (None, 2.0)], "x double, y double")
    model = fit_boosted_trees(empty, "y", "identity", ["x"], BoostParams(n_trees=2))
    assert model.base_margin == 2.0 and with_margin(empty, model, "m").first()["m"] == 2.0
