"""Laws of the trained models: tree shape, held-out quality, importances, reload."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agrospark.operators import training as operators
from agrospark.operators.scoring import predict_irrigation
from agrospark.plans import training
from agrospark.plans.models import SCORE_COLUMNS, bundle_version
from agrospark.schema import FEATURES
from agrospark.sources.releases import current_release, publish


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    return training.fit_models(spark, sf01)


def _depth(nodes: dict[int, tuple[int | None, int | None]], node: int = 0) -> int:
    left, right = nodes[node]
    if left is None:
        return 0
    return 1 + max(_depth(nodes, left), _depth(nodes, right))


@pytest.mark.parametrize("job", [training.train_pump_classifier, training.train_volume_regressor])
def test_tree_shape(spark, sf01, fitted, job):
    rows = job(spark, sf01).collect()
    trees = {}
    for r in rows:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = (r["left"], r["right"])
    assert sorted(trees) == list(range(100))
    for nodes in trees.values():
        assert len(nodes) <= 31 and _depth(nodes) <= 4
    assert {r["intercept"] for r in rows} == {0.0}


def test_held_out_quality(spark, sf01, fitted):
    report = {(r["model"], r["metric"]): r["value"] for r in training.train_and_evaluate(spark, sf01).collect()}
    test = fitted.rows.filter(F.col("split") == "test")
    majority = max(test.filter(F.col("pump_status") == c).count() for c in (0, 1)) / test.count()
    assert report[("pump_status", "accuracy")] >= 0.75
    assert report[("pump_status", "accuracy")] > majority
    assert report[("irrigation_volume", "r2")] >= 0.5
    assert report[("dataset", "n_test")] == test.count()


def test_importances_sum_to_one(spark, sf01, fitted):
    rows = training.feature_importance(spark, sf01).collect()
    for model in ("pump_status", "irrigation_volume"):
        mine = [r for r in rows if r["model"] == model]
        assert len(mine) == 5
        assert abs(sum(r["importance"] for r in mine) - 1.0) < 1e-9
        assert sorted(r["rank"] for r in mine) == [1, 2, 3, 4, 5]


def test_node_scores_match_mllib(spark, sf01, fitted):
    clf, reg = fitted.ensembles()
    from agrospark.operators.scoring import with_margin
    test = fitted.rows.filter(F.col("split") == "test")
    ours = with_margin(with_margin(test, reg, "r"), clf, "m")
    mllib = fitted.regressor.transform(ours).withColumnRenamed("prediction", "reg_pred")
    mllib = fitted.classifier.transform(mllib.drop("rawPrediction", "probability"))
    diffs = mllib.select(F.max(F.abs(F.col("r") - F.col("reg_pred"))).alias("dr"),
                         F.count_if((F.col("m") >= 0) != (F.col("prediction") == 1)).alias("mismatch")).first()
    assert diffs["dr"] < 1e-9 and diffs["mismatch"] == 0


def test_released_models_are_used_at_once(spark, sf01, fitted, tmp_path):
    releases = str(tmp_path / "releases")
    first = training.score_with_current(spark, sf01, releases)
    days = spark.read.parquet(f"{sf01}/labelled_days.parquet")
    stored = predict_irrigation(days, *bundle_version(spark, sf01)).select("site_id", "date", F.lit(1), *SCORE_COLUMNS)
    assert first.exceptAll(stored).isEmpty()

    version = training.next_version(spark, sf01)
    assert version == 3 and training.next_version(spark, sf01, released=7) == 8
    tables = publish(spark, releases, version, lambda path: training.write_release(spark, sf01, fitted, path, 1, version))
    assert current_release(spark, releases) == (version, tables)
    theirs = training.score_with_current(spark, sf01, releases)
    mine = predict_irrigation(days, *fitted.ensembles()).select("site_id", "date", F.lit(3), *SCORE_COLUMNS)
    assert mine.exceptAll(theirs).isEmpty()
    trees = spark.read.parquet(f"{sf01}/model_trees.parquet")
    assert trees.exceptAll(spark.read.parquet(f"{tables}/model_trees.parquet")).isEmpty()
    with pytest.raises(Exception, match="exists"):  # a version is released once
        publish(spark, releases, version, lambda path: None)


def test_new_models_are_released_and_score_every_day(spark, sf01, tmp_path):
    scored = training.current_model_scoring(spark, sf01, str(tmp_path / "releases"))
    report = {(r["bundle"], r["metric"]): r for r in training.model_release(spark, sf01).collect()}
    better = (report["new", "accuracy"]["value"] > report["stored", "accuracy"]["value"]
              and report["new", "rmse"]["value"] < report["stored", "rmse"]["value"])
    assert {r["released"] for r in report.values()} == {better}
    assert [r[0] for r in scored.select("version").distinct().collect()] == [3 if better else 1]
    assert scored.count() == spark.read.parquet(f"{sf01}/labelled_days.parquet").count()


def test_missing_features_score_like_their_medians(spark, sf01, fitted):
    days = spark.read.parquet(f"{sf01}/labelled_days.parquet").select("site_id", "date", *FEATURES)
    filled = predict_irrigation(days.fillna(fitted.medians), *fitted.ensembles()).select("site_id", "date", *SCORE_COLUMNS)
    assert filled.exceptAll(predict_irrigation(days, *fitted.ensembles()).select(filled.columns)).isEmpty()


def test_newest_year_is_kept_apart(spark):
    days = spark.sql("SELECT explode(sequence(date'2024-01-01', date'2025-12-31')) AS date")
    past, new = training.newest_year(days.union(spark.sql("SELECT CAST(null AS DATE)")))
    assert (past.count(), new.count()) == (367, 365)


def test_training_rows_are_spread_evenly(spark):
    rows = spark.range(120_000, numPartitions=1).select(F.col("id").alias("features_scaled"), F.lit(1).alias("pump_status"))
    uneven = rows.union(rows.limit(10))
    sizes = [r["count"] for r in operators.spread_evenly(uneven, "pump_status").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 120_010 and len(sizes) == 3 and max(sizes) - min(sizes) < 10


def test_only_the_model_asked_for_is_fitted(spark, tmp_path, monkeypatch):
    rows = [(1, i / 7, i / 9, float(i), 20.0 + i, 1 + i % 3, i % 2, float(i % 2)) for i in range(40)]
    spark.createDataFrame(rows, "site_id bigint, ETo double, VPD double, soil_moisture double, soil_temp double, categorie int, "
                                "pump_status int, irrigation_volume double").write.parquet(f"{tmp_path}/labelled_days.parquet")

    def refuse(train):
        raise AssertionError("the volume model is not needed")
    monkeypatch.setattr(operators, "fit_regressor", refuse)
    monkeypatch.setattr(operators, "fit_classifier", lambda train, fit=operators.fit_classifier: fit(train, operators.GbtParams(n_trees=2)))
    assert training.train_pump_classifier(spark, str(tmp_path)).select("tree_id").distinct().count() == 2
