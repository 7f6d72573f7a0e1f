"""Tree flattening and scoring against a brute-force walk of the JSON dumps, and the model bundle."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from agrospark.plans import models
from agrospark.sources.tables import read_table


def _flatten(doc: dict, features: list[str]) -> dict[int, dict]:
    out, stack = {}, [doc]
    while stack:
        n = stack.pop()
        out[n["nodeid"]] = n
        stack.extend(n.get("children", []))
    for n in out.values():
        if "leaf" not in n:
            s = n["split"]
            n["f"] = features.index(s) if s in features else int(s[1:])
    return out


def _walk(nodes: dict[int, dict], z: list[float | None]) -> float:
    n = nodes[0]
    while "leaf" not in n:
        x = z[n["f"]]
        nxt = n["missing"] if x is None else (n["yes"] if x < n["split_condition"] else n["no"])
        n = nodes[nxt]
    return n["leaf"]


@pytest.fixture(scope="module")
def reference(spark, sf001):
    cards = {(r["model"], r["version"]): r for r in read_table(spark, sf001, "model_cards").collect()}
    trees = {}
    for r in read_table(spark, sf001, "model_trees").collect():
        feats = list(cards[(r["model"], r["version"])]["features"])
        trees.setdefault((r["model"], r["version"]), []).append(_flatten(json.loads(r["dump"]), feats))
    return cards, trees


def test_flattened_nodes_match_the_dumps(spark, sf001, reference):
    _, trees = reference
    got = models.tree_dump_flatten(spark, sf001).collect()
    expected = sum(len(t) for ts in trees.values() for t in ts)
    assert len(got) == expected
    for r in got:
        assert (r["leaf_value"] is None) != r["is_leaf"]


def test_margins_match_brute_force(spark, sf001, reference):
    cards, trees = reference
    rows = read_table(spark, sf001, "labelled_days").collect()
    got = models.ensemble_scoring(spark, sf001).collect()
    by_key = {}
    for r in got:
        by_key.setdefault((r["model"], r["version"], r["site_id"], r["date"]), []).append(r)
    checked = 0
    for (model, version), ts in trees.items():
        card = cards[(model, version)]
        for row in rows[:300]:
            z = [None if row[f] is None else (float(row[f]) - m) / s
                 for f, m, s in zip(card["features"], card["feature_mean"], card["feature_scale"])]
            margin = (card["base_margin"] or 0.0) + sum(_walk(t, z) for t in ts)
            cands = by_key[(model, version, row["site_id"], row["date"])]
            assert any(math.isclose(c["margin"], margin, abs_tol=1e-9) for c in cands)
            if card["link"] == "logistic":
                p = 1 / (1 + math.exp(-margin))
                assert any(math.isclose(c["probability"], p, abs_tol=1e-9) for c in cands)
            checked += 1
    assert checked > 0


def test_batch_scoring_rules(spark, sf001):
    df = models.batch_irrigation_scoring(spark, sf001)
    assert df.count() == read_table(spark, sf001, "labelled_days").count()
    bad = df.filter(((F.col("pump_status_pred") == 0) & (F.col("irrigation_volume_pred") != 0))
                    | (F.col("irrigation_volume_pred") < 0) | (F.col("irrigation_volume_pred") > 15)
                    | (F.col("confidence") < 0.5) | F.col("pump_status_pred").isNull()).count()
    assert bad == 0


def test_bundle_roundtrip_scores_identically(spark, sf001):
    rows = {r["output_column"]: r for r in models.model_bundle_roundtrip(spark, sf001).collect()}
    assert set(rows) == {"pump_status_pred", "confidence", "irrigation_volume_pred", "raw_volume"}
    for r in rows.values():
        assert r["mismatches"] == 0 and r["max_abs_diff"] == 0.0


def test_bundle_load_fails_on_missing_part(spark, sf001, tmp_path):
    from agrospark.sources.bundle import ModelBundle
    clf, reg = models.bundle_version(spark, sf001, 1)
    path = str(tmp_path / "bundle")
    ModelBundle(clf, reg, {"dataset": "test"}).save(spark, path)
    assert ModelBundle.load(spark, path).classifier.trees.keys() == clf.trees.keys()
    with pytest.raises(FileNotFoundError):
        ModelBundle.load(spark, str(tmp_path / "absent"))


def test_unknown_split_rejects_tree(spark, sf001):
    from agrospark.sources.trees import flatten_tree_dumps
    cards = read_table(spark, sf001, "model_cards")
    # A made-up dump whose split names no known feature.
    bad = spark.createDataFrame(
        [("pump_status", 1, 99, '{"nodeid":0,"split":"wind","split_condition":1.0,"yes":1,"no":2,"missing":2,'
                                '"children":[{"nodeid":1,"leaf":0.5},{"nodeid":2,"leaf":-0.5}]}')],
        "model STRING, version INT, tree_id INT, dump STRING")
    nodes, rejected = flatten_tree_dumps(bad, cards)
    assert nodes.count() == 0
    assert [r["reason"] for r in rejected.collect()] == ["unknown split wind"]


def test_scoring_jobs_match_reference_sql(spark, sf001):
    from agrospark.plans import models_sql
    from tests.frames import assert_same_rows, sql_rows
    cases = [(models.tree_dump_flatten, models_sql.TREE_NODES_SQL),
             (models.ensemble_scoring, models_sql.ENSEMBLE_MARGIN_SQL),
             (models.batch_irrigation_scoring, models_sql.BATCH_SCORE_SQL),
             (models.confusion_matrix, models_sql.CONFUSION_COUNTS_SQL),
             (models.classification_metrics, models_sql.CLASSIFICATION_METRICS_SQL),
             (models.regression_metrics, models_sql.REGRESSION_METRICS_SQL),
             (models.prediction_errors, models_sql.PREDICTION_ERROR_SQL),
             (models.scored_decision_summary, models_sql.SCORED_SUMMARY_SQL),
             (models.scoring_parity, models_sql.SCORING_PARITY_SQL),
             (models.score_scenarios, models_sql.WHAT_IF_SCENARIO_SQL),
             (models.model_bundle_roundtrip, models_sql.BUNDLE_ROUNDTRIP_SQL)]
    for job, sql in cases:
        assert_same_rows(job(spark, sf001), sql_rows(sf001, sql), rel=1e-9, abs_tol=1e-9)


def test_any_scenario_is_scored_with_a_reloaded_bundle(spark, sf001, tmp_path):
    from agrospark.operators import evaluation
    from agrospark.sources.bundle import ModelBundle
    path = str(tmp_path / "bundle")
    models.stored_bundle(spark, sf001).save(spark, path)
    bundle = ModelBundle.load(spark, path)
    # Scenarios made up for this test: a dry hot day of an unknown class, a wet cold one, and one without inputs.
    scenarios = spark.createDataFrame(
        [("dry", 7.0, 0.9, 20.0, 25.0, 9, 1, 6.0), ("wet", 1.0, 0.1, 80.0, 5.0, 1, 0, 0.0), ("none", None, None, None, None, None, None, None)],
        "name STRING, ETo DOUBLE, VPD DOUBLE, soil_moisture DOUBLE, soil_temp DOUBLE, categorie INT, "
        "pump_status INT, irrigation_volume DOUBLE")
    got = {r["name"]: r for r in evaluation.score_scenarios(scenarios, bundle).collect()}
    assert got["dry"]["categorie"] == got["none"]["categorie"] == 2
    assert got["dry"]["tags"][:4] == ["high_eto", "high_vpd", "dry", "hot"]
    assert got["wet"]["tags"][:4] == ["low_eto", "low_vpd", "wet", "cold"]
    assert all(r["run_minutes"] == 10 * r["volume"] for r in got.values())
    errors = {r["name"]: r for r in evaluation.prediction_errors(scenarios, bundle).collect()}
    assert set(errors) == {"dry", "wet"}
    assert errors["wet"]["status_match"] == (got["wet"]["decision"] == "OFF")
    same = evaluation.scoring_parity(scenarios, bundle, bundle).first()
    assert (same["rows"], same["status_mismatches"], same["max_volume_gap"]) == (3, 0, 0.0)


def test_a_replaced_card_counts_at_once(spark, sf001, tmp_path):
    for name in ("model_trees", "model_cards", "labelled_days"):
        read_table(spark, sf001, name).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    before = models.bundle_version(spark, str(tmp_path))[0].base_margin
    cards = read_table(spark, sf001, "model_cards").withColumn("base_margin", F.col("base_margin") + 1)
    cards.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/model_cards.parquet")
    assert models.bundle_version(spark, str(tmp_path))[0].base_margin == before + 1


def test_rejected_trees_are_written_with_their_reason(spark, sf001, tmp_path):
    read_table(spark, sf001, "model_cards").write.parquet(f"{tmp_path}/model_cards.parquet")
    # One tree's dump is cut short for this test.
    trees = read_table(spark, sf001, "model_trees").withColumn("dump", F.when(F.col("tree_id") == 3, F.expr("left(dump, 50)")).otherwise(F.col("dump")))
    trees.write.parquet(f"{tmp_path}/model_trees.parquet")
    nodes = models.tree_dump_flatten(spark, str(tmp_path), out=f"{tmp_path}/nodes")
    rejected = spark.read.parquet(f"{tmp_path}/nodes/rejected").collect()
    assert len(rejected) == 4 and {(r["tree_id"], r["reason"]) for r in rejected} == {(3, "unparseable node")}
    assert nodes.filter("tree_id = 3").isEmpty() and not nodes.isEmpty()
