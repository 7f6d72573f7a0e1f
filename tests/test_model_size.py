"""Quality of models cut to fewer trees, and litres decided with constant and with own weather."""

import pytest
from pyspark.sql import functions as F

from agrospark.operators import metrics
from agrospark.operators.scoring import Ensemble, predict_irrigation
from agrospark.plans import advice, models, training


def cut(ens: Ensemble, k: int) -> Ensemble:
    return Ensemble(**{**vars(ens), "trees": {t: ens.trees[t] for t in sorted(ens.trees)[:k]}})


def test_cut_models_score_like_models_with_fewer_trees(spark, sf001):
    found = {r["trees_per_model"]: r for r in models.model_size_tradeoff(spark, sf001).collect()}
    pair = models.bundle_version(spark, sf001)
    assert sorted(found) == list(range(1, max(len(e.trees) for e in pair) + 1))
    days = spark.read.parquet(f"{sf001}/labelled_days.parquet").where("pump_status in (0, 1) and irrigation_volume is not null")
    whole = predict_irrigation(days, *pair).withColumnRenamed("pump_status_pred", "whole")
    for k in (1, 7, len(found)):
        small = [cut(e, k) for e in pair]
        scored = predict_irrigation(whole.drop("confidence", "irrigation_volume_pred", "raw_volume"), *small)
        assert found[k]["changed_decisions"] == scored.where("whole != pump_status_pred").count()
        assert found[k]["accuracy"] == pytest.approx(metrics.classification_metrics(scored).first()["accuracy"])
        assert found[k]["rmse"] == pytest.approx(metrics.regression_metrics(scored).first()["rmse"])
        assert found[k]["nodes"] == sum(len(t) for e in small for t in e.trees.values())
        assert found[k]["memory_kb"] == 2 * sum(len(e.trees) for e in small)
    assert found[len(found)]["changed_decisions"] == 0


def test_litres_are_compared_on_days_that_both_tables_have(spark):
    schema = "device_id bigint, day int, litres double"
    fixed = spark.createDataFrame([(1, 1, 5.0), (1, 2, 0.0), (1, 3, 4.0), (1, 4, None), (1, 5, 9.0), (2, 1, 1.0)], schema)
    own = spark.createDataFrame([(1, 1, 0.0), (1, 2, 3.0), (1, 3, 1.0), (1, 4, 2.0), (2, 1, None)], schema)
    assert [tuple(r) for r in advice.compare_litres(fixed, own).collect()] == [(1, 3, 9.0, 4.0, 5.0, 1, 1)]


def test_models_trained_on_days_with_gaps(spark, sf01, tmp_path):
    p = training.BoostParams(n_trees=15, learning_rate=0.4)
    found = {(r["model"], r["metric"]): r["value"] for r in training.train_with_gaps(spark, sf01, p, str(tmp_path)).collect()}
    assert found["pump_status", "accuracy"] >= 0.75 and found["irrigation_volume", "r2"] >= 0.5
    loaded = training.ModelBundle.load(spark, f"{tmp_path}/bundle")
    days = spark.read.parquet(f"{sf01}/labelled_days.parquet").withColumn("ETo", F.lit(None).cast("double"))
    assert predict_irrigation(days, loaded.classifier, loaded.regressor).where("pump_status_pred is null").isEmpty()
