"""Jobs over the stored tree ensembles: node tables, scores, decisions and their evaluation."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrospark.operators import evaluation, metrics, quality
from agrospark.operators.evaluation import SCORE_COLUMNS
from agrospark.operators.scoring import (GENERATED_NODES, Ensemble, decide, leaf_values, load_ensembles, node_count, predict_irrigation,
                                         probability_expr, with_margins)
from agrospark.schema import FEATURES
from agrospark.session import run_dir
from agrospark.sources.bundle import ModelBundle
from agrospark.sources.tables import files_state, read_table
from agrospark.sources.trees import flatten_tree_dumps

log = logging.getLogger(__name__)


def node_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Node table, rejected trees and model cards."""
    cards = read_table(spark, base, "model_cards")
    depth = cards.agg(F.max("params.max_depth")).first()[0]
    nodes, rejected = flatten_tree_dumps(read_table(spark, base, "model_trees"), cards,
                                         levels=None if depth is None else int(depth) + 1)
    return nodes, rejected, cards


_LOADED: dict[tuple, tuple[dict, dict]] = {}


def _loaded(spark: SparkSession, base: str) -> tuple[dict[tuple[str, int], Ensemble], dict]:
    """Ensembles and kinds of every stored model version, loaded once per application and state of the files.

    Models are small artefacts (trees x nodes), so every job can send them to its tasks. A rejected tree
    raises an error, since the rest of its model would give other scores.
    """
    key = (spark.sparkContext.applicationId, base, *(files_state(read_table(spark, base, name)) for name in ("model_trees", "model_cards")))
    if key not in _LOADED:
        nodes, rejected, cards = node_tables(spark, base)
        bad = rejected.limit(5).collect()
        if bad:
            raise ValueError("model trees were rejected: " + "; ".join(
                f"{r['model']} version {r['version']} tree {r['tree_id']}: {r['reason']}" for r in bad))
        kinds = {(r["model"], r["version"]): r["kind"]
                 for r in cards.select("model", "version", "kind").collect()}
        _LOADED[key] = (load_ensembles(nodes, cards), kinds)
    return _LOADED[key]


def ensembles(spark: SparkSession, base: str) -> dict[tuple[str, int], Ensemble]:
    return _loaded(spark, base)[0]


def bundle_version(spark: SparkSession, base: str, version: int = 1) -> tuple[Ensemble, Ensemble]:
    """(classifier, regressor) of one model version, chosen by the cards' kind."""
    ens, cards = _loaded(spark, base)
    clf = [e for k, e in ens.items() if k[1] == version and cards.get(k) == "classifier"]
    reg = [e for k, e in ens.items() if k[1] == version and cards.get(k) == "regressor"]
    if not clf or not reg:
        raise ValueError(f"model version {version} lacks a classifier or a regressor")
    return clf[0], reg[0]


def stored_bundle(spark: SparkSession, base: str, version: int = 1) -> ModelBundle:
    """One stored model version as a bundle."""
    return ModelBundle(*bundle_version(spark, base, version), {"version": version})


def _scored(spark: SparkSession, base: str, version: int = 1) -> DataFrame:
    clf, reg = bundle_version(spark, base, version)
    return predict_irrigation(read_table(spark, base, "labelled_days"), clf, reg)


def tree_dump_flatten(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per node of every stored tree, with resolved feature indexes and child links.

    Trees that can't be used are written to ``out``/rejected (a new run folder by default) with the reason, and have no nodes.
    """
    nodes, rejected, _ = node_tables(spark, base)
    path = f"{out or run_dir(spark, 'tree_nodes')}/rejected"
    rejected.write.mode("errorifexists").parquet(path)
    count = spark.read.parquet(path).count()
    if count:
        log.warning("%d model trees were rejected; reasons lie in %s", count, path)
    return nodes


def ensemble_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Raw margin and probability of every stored model version for every training row."""
    days = read_table(spark, base, "labelled_days")
    # As many models share a scan as fit into one generated method.
    scans: list[list[Ensemble]] = [[]]
    for _, ens in sorted(ensembles(spark, base).items()):
        if scans[-1] and sum(map(node_count, [*scans[-1], ens])) > GENERATED_NODES:
            scans.append([])
        scans[-1].append(ens)
    return reduce(DataFrame.unionByName, (_margins_by_model(days, group) for group in scans))


def _margins_by_model(days: DataFrame, group: list[Ensemble]) -> DataFrame:
    names = {f"__margin_{i}": ens for i, ens in enumerate(group)}
    scores = F.array(*(F.struct(F.lit(ens.model).alias("model"), F.lit(ens.version).alias("version"), F.col(name).alias("margin"),
                                probability_expr(ens, F.col(name)).alias("probability")) for name, ens in names.items()))
    return with_margins(days, names).select("site_id", "date", F.inline(scores)).select(
        "model", "version", "site_id", "date", "margin", "probability")


def batch_irrigation_scoring(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score every training row with the version-1 models and write the scored table.

    The table goes to ``out`` (a new run folder by default).
    """
    scored = _scored(spark, base).select("site_id", "date", *SCORE_COLUMNS)
    path = out or f"{run_dir(spark, 'scored_days')}/scored"
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _labelled_predictions(spark: SparkSession, base: str) -> DataFrame:
    return _scored(spark, base).filter(F.col("pump_status").isin(0, 1))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of version-1 decisions, overall and per class."""
    return metrics.classification_metrics(_labelled_predictions(spark, base), by=["categorie"])


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Actual by predicted pump status counts for the version-1 classifier."""
    return metrics.confusion_matrix(_labelled_predictions(spark, base))


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """R2, MAE and RMSE of version-1 gated and clipped volumes."""
    df = _scored(spark, base).filter(F.col("irrigation_volume").isNotNull())
    return metrics.regression_metrics(df)


def prediction_errors(spark: SparkSession, base: str) -> DataFrame:
    """Status match and absolute volume error of version-1 predictions on labelled rows."""
    found = evaluation.prediction_errors(read_table(spark, base, "labelled_days"), stored_bundle(spark, base))
    return found.select("site_id", "date", "pump_status", "pump_status_pred", "status_match",
                        "irrigation_volume", "irrigation_volume_pred", "volume_abs_error")


def scored_decision_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per site: version-1 decisions, ON/OFF shares, mean and max predicted ON volume."""
    return quality.decision_summary(_scored(spark, base), status="pump_status_pred",
                                    volume="irrigation_volume_pred")


def scoring_parity(spark: SparkSession, base: str) -> DataFrame:
    """Original against single-precision re-export: decision mismatches and volume gaps."""
    return evaluation.scoring_parity(read_table(spark, base, "labelled_days"), stored_bundle(spark, base, 1),
                                     stored_bundle(spark, base, 2))


def score_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """What-if scoring of the labelled days with advisory tags, run time and the class crop coefficient."""
    scored = evaluation.score_scenarios(read_table(spark, base, "labelled_days"), stored_bundle(spark, base))
    return scored.select("site_id", "date", "categorie", "decision", "confidence", "volume", "run_minutes",
                         "class_kc", "tags")


def model_size_tradeoff(spark: SparkSession, base: str) -> DataFrame:
    """Size and decision quality of the version-1 models cut to their first 1, 2, 3 and more trees.

    Every labelled day passes the trees once; its leaf values are summed up for each number of trees kept.
    """
    clf, reg = bundle_version(spark, base)
    most = max(len(clf.trees), len(reg.trees))
    sizes = []
    for k in range(1, most + 1):
        kept = [ens.trees[t] for ens in (clf, reg) for t in sorted(ens.trees)[:k]]
        sizes.append((k, sum(map(len, kept)), 2 * len(kept)))
    days = read_table(spark, base, "labelled_days").filter(F.col("pump_status").isin(0, 1) & F.col("irrigation_volume").isNotNull())
    leaves = leaf_values(days, {"clf": clf, "reg": reg}).select("pump_status", "irrigation_volume", "clf", "reg")

    def margin(name: str, ens: Ensemble, trees) -> Column:
        return F.aggregate(F.slice(name, F.lit(1), trees), F.lit(ens.base_margin), lambda total, leaf: total + leaf)
    whole = leaves.withColumns({"__margin": margin("clf", clf, F.lit(most)), "raw_volume": F.lit(0.0)})
    whole = decide(whole, clf).withColumnRenamed("pump_status_pred", "whole_pred")
    cut = whole.drop("confidence", "irrigation_volume_pred").withColumn(
        "trees_per_model", F.explode(F.sequence(F.lit(1), F.lit(most))))
    scored = decide(cut.withColumns({"__margin": margin("clf", clf, F.col("trees_per_model")),
                                     "raw_volume": margin("reg", reg, F.col("trees_per_model"))}), clf)
    error = F.col("irrigation_volume") - F.col("irrigation_volume_pred")
    quality = scored.groupBy("trees_per_model").agg(
        F.count_if(F.col("pump_status_pred") != F.col("whole_pred")).alias("changed"),
        F.avg((F.col("pump_status") == F.col("pump_status_pred")).cast("double")).alias("accuracy"),
        F.sqrt(F.avg(error * error)).alias("rmse"))
    return (spark.createDataFrame(sizes, "trees_per_model INT, nodes BIGINT, memory_kb INT")
            .join(F.broadcast(quality), "trees_per_model", "left")
            .select("trees_per_model", "nodes", "memory_kb", F.coalesce("changed", F.lit(0)).alias("changed_decisions"),
                    "accuracy", "rmse"))


def model_bundle_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Save the version-1 models as one bundle, reload it, and compare scores on every row."""
    clf, reg = bundle_version(spark, base, 1)
    cards = read_table(spark, base, "model_cards").filter(F.col("version") == 1) \
        .select("model", "trained_at", "train_rows", "test_rows").collect()
    meta = {
        "saved_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "dataset": "labelled_days",
        "features": FEATURES,
        "outputs": ["pump_status", "irrigation_volume"],
        "models": {r["model"]: {"trained_at": r["trained_at"], "train_rows": r["train_rows"],
                                "test_rows": r["test_rows"],
                                "total_rows": (r["train_rows"] or 0) + (r["test_rows"] or 0)}
                   for r in cards},
    }
    path = f"{run_dir(spark, 'model_bundle')}/bundle"
    ModelBundle(clf, reg, meta).save(spark, path)
    loaded = ModelBundle.load(spark, path)
    ld = read_table(spark, base, "labelled_days")
    first = predict_irrigation(ld, clf, reg).select(
        *ld.columns, *[F.col(c).alias(f"{c}_a") for c in SCORE_COLUMNS])
    both = predict_irrigation(first, loaded.classifier, loaded.regressor)
    aggs = [F.count(F.lit(1)).alias("rows_scored")]
    for c in SCORE_COLUMNS:
        a, b = F.col(f"{c}_a"), F.col(c)
        aggs += [F.count_if(~a.eqNullSafe(b)).alias(f"__mm_{c}"),
                 F.coalesce(F.max(F.abs(a.cast("double") - b.cast("double"))), F.lit(0.0)).alias(f"__d_{c}")]
    summary = both.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("output_column"), F.col("rows_scored"),
                 F.col(f"__mm_{c}").alias("mismatches"), F.col(f"__d_{c}").alias("max_abs_diff"))
        for c in SCORE_COLUMNS])).alias("r")
    return summary.select(rows).select("r.*")
