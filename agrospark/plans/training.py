"""Training jobs: clean, scale, split, fit both boosted-tree models, evaluate and save a bundle."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrospark.operators import metrics, training
from agrospark.operators.boosting import BoostParams, fit_boosted_trees
from agrospark.operators.sampling import stratified_split
from agrospark.operators.scoring import Ensemble, predict_irrigation
from agrospark.plans import ingest
from agrospark.plans.models import SCORE_COLUMNS, bundle_version
from agrospark.schema import FEATURES, TABLE_SCHEMAS
from agrospark.session import materialize, run_dir
from agrospark.sources.bundle import ModelBundle
from agrospark.sources.releases import current_release, publish
from agrospark.sources.tables import files_state, read_table, table_path
from agrospark.sources.trees import tree_dump

log = logging.getLogger(__name__)


# The newest year of labelled days, kept apart to test models on days they never saw.
NEW_DAYS = 365


@dataclass
class Trained:
    """Cleaned, scaled and split days, and both models, each fitted on the training part when first asked for."""

    rows: DataFrame
    scaler: list[tuple[str, float, float]]
    medians: dict[str, float]

    @cached_property
    def classifier(self) -> GBTClassificationModel:
        return training.fit_classifier(self.rows.filter(F.col("split") == "train"))

    @cached_property
    def regressor(self) -> GBTRegressionModel:
        return training.fit_regressor(self.rows.filter(F.col("split") == "train"))

    @cached_property
    def classifier_nodes(self) -> DataFrame:
        spark = self.rows.sparkSession
        return training.model_nodes(spark, self.classifier, f"{run_dir(spark, 'training')}/mllib_classifier", classifier=True)

    @cached_property
    def regressor_nodes(self) -> DataFrame:
        spark = self.rows.sparkSession
        return training.model_nodes(spark, self.regressor, f"{run_dir(spark, 'training')}/mllib_regressor", classifier=False)

    def ensembles(self, version: int = 0) -> tuple[Ensemble, Ensemble]:
        clf = training.to_ensemble(self.classifier_nodes, "pump_status", "logistic", self.scaler, self.medians, version)
        reg = training.to_ensemble(self.regressor_nodes, "irrigation_volume", "identity", self.scaler, self.medians,
                                   version)
        return clf, reg


def fit(df: DataFrame, test_size: float = 0.2) -> Trained:
    """Clean, scale and split labelled days for both models."""
    prepared, scaler, medians = training.prepare(df, seed=42, test_size=test_size)
    return Trained(materialize(prepared), scaler, medians)


_FITTED: dict[tuple, Trained] = {}


def _fitted_once(days: DataFrame, part: str, make: Callable[[], Trained]) -> Trained:
    """One fit per application, state of the input files and part of the days; later jobs reuse it."""
    key = (days.sparkSession.sparkContext.applicationId, part, files_state(days))
    if key not in _FITTED:
        _FITTED[key] = make()
    return _FITTED[key]


def fit_models(spark: SparkSession, base: str) -> Trained:
    """Both models fitted on four fifths of the labelled days."""
    days = read_table(spark, base, "labelled_days")
    return _fitted_once(days, "split", lambda: fit(days))


def newest_year(days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Past days, and the new ones: those less than a year before the latest date. A row without a date is a past one."""
    last = days.agg(F.max("date")).first()[0]
    new = F.coalesce(F.col("date") > F.date_sub(F.lit(last).cast("date"), NEW_DAYS), F.lit(False))
    return days.filter(~new), days.filter(new)


def fit_past_days(days: DataFrame) -> Trained:
    """Both models fitted on every day but those of the newest year."""
    return _fitted_once(days, "past", lambda: fit(newest_year(days)[0], test_size=0))


def _node_output(nodes: DataFrame) -> DataFrame:
    return nodes.select("tree_id", "node_id", "is_leaf", "feature", "threshold", "leaf_value", "left",
                        "right", F.lit(0.0).alias("intercept"))


def train_pump_classifier(spark: SparkSession, base: str) -> DataFrame:
    """The trained pump classifier as node rows (100 trees of depth at most 4)."""
    return _node_output(fit_models(spark, base).classifier_nodes)


def train_volume_regressor(spark: SparkSession, base: str) -> DataFrame:
    """The trained volume regressor as node rows, fitted on all training rows including OFF zeros."""
    return _node_output(fit_models(spark, base).regressor_nodes)


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Importance and rank of the five features in each trained model."""
    fitted = fit_models(spark, base)
    rows = [(name, f, imp, rank)
            for name, model in (("pump_status", fitted.classifier), ("irrigation_volume", fitted.regressor))
            for f, imp, rank in training.importance_rows(model)]
    return spark.createDataFrame(rows, "model STRING, feature STRING, importance DOUBLE, rank INT")


CLASS_METRICS = ["accuracy", "precision", "recall", "f1"]
VOLUME_METRICS = ["r2", "mae", "rmse"]
QUALITY = [*(("pump_status", m) for m in CLASS_METRICS), *(("irrigation_volume", m) for m in VOLUME_METRICS)]


def model_quality(scored: DataFrame) -> DataFrame:
    """One row with the metrics of both models over scored rows with both labels."""
    return _one_row_join(metrics.classification_metrics(scored).select("rows", *CLASS_METRICS),
                         metrics.regression_metrics(scored).select(*VOLUME_METRICS))


def evaluate(fitted: Trained) -> DataFrame:
    """Test-part metrics of both models, scored through their node tables."""
    test = fitted.rows.filter(F.col("split") == "test")
    counts = fitted.rows.agg(F.count(F.lit(1)).alias("n_total"), F.count_if(F.col("split") == "train").alias("n_train"),
                             F.count_if(F.col("split") == "test").alias("n_test"))
    wide = _one_row_join(model_quality(predict_irrigation(test, *fitted.ensembles())), counts)
    return _metric_rows(wide, [*QUALITY, *(("dataset", m) for m in ("n_total", "n_train", "n_test"))])


def _metric_rows(wide: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    rows = F.explode(F.array(*[F.struct(F.lit(model).alias("model"), F.lit(m).alias("metric"),
                                        F.col(m).cast("double").alias("value")) for model, m in items]))
    return wide.select(rows.alias("r")).select("r.*")


def _one_row_join(*frames: DataFrame) -> DataFrame:
    out = frames[0].withColumn("__one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("__one", F.lit(1))), on="__one")
    return out.drop("__one")


def save_bundle(spark: SparkSession, fitted: Trained, path: str, dataset: str, **facts) -> str:
    """Save both models, the scaler and what they were trained on as one bundle; its path is logged."""
    importances = {name: training.importance_rows(m)
                   for name, m in (("pump_status", fitted.classifier), ("irrigation_volume", fitted.regressor))}
    meta = {"saved_at": dt.datetime.now(dt.timezone.utc).isoformat(), "dataset": dataset, "features": FEATURES,
            "outputs": ["pump_status", "irrigation_volume"], "feature_importance": importances, **facts}
    ModelBundle(*fitted.ensembles(), meta).save(spark, path)
    log.info("model bundle saved to %s; feature importance %s", path, importances)
    return path


def _report(spark: SparkSession, fitted: Trained, path: str, dataset: str) -> DataFrame:
    """Evaluate the fitted models, save them with the figures and return the report."""
    report = materialize(evaluate(fitted))
    values = {f"{r['model']}.{r['metric']}": r["value"] for r in report.collect()}
    save_bundle(spark, fitted, path, dataset, metrics=values, total_rows=int(values["dataset.n_total"]),
                train_rows=int(values["dataset.n_train"]), test_rows=int(values["dataset.n_test"]))
    return report


def train_and_evaluate(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean, scale, split 80/20, fit both models, evaluate on the test part and save the bundle.

    The bundle goes to ``out``/bundle (a new run folder by default).
    """
    folder = out or run_dir(spark, "train_and_evaluate")
    report = _report(spark, fit_models(spark, base), f"{folder}/bundle", "labelled_days")
    return report.filter(F.col("metric") != "n_total")


def train_with_gaps(spark: SparkSession, base: str, p: BoostParams = BoostParams(), out: str | None = None) -> DataFrame:
    """Both models trained on days whose missing measures stay missing, judged on a fifth of the days kept apart.

    The trees learn which branch a missing measure takes, so no median stands in for it. The models are
    saved as a bundle under ``out`` (a new run folder by default). One row per model and metric.
    """
    days = training.with_labels(training.typed_days(read_table(spark, base, "labelled_days")))
    rows = materialize(stratified_split(days, "pump_status", test_size=0.2, seed=p.seed))
    train = rows.filter(F.col("split") == "train")
    models = [fit_boosted_trees(train, label, link, p=p)
              for label, link in (("pump_status", "logistic"), ("irrigation_volume", "identity"))]
    report = materialize(_metric_rows(model_quality(predict_irrigation(rows.filter(F.col("split") == "test"), *models)), QUALITY))
    path = f"{out or run_dir(spark, 'training_with_gaps')}/bundle"
    ModelBundle(*models, {"dataset": "labelled_days", "features": FEATURES}).save(spark, path)
    log.info("model bundle saved to %s", path)
    return report


def retrain_from_sources(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Both models retrained from the raw weather, soil and station sources in one run.

    Under ``out`` (a new run folder by default): the fused daily table ``fused``,
    the validated ``training`` table and the model ``bundle``. When the training
    table fails its quality gate, the run stops before anything is written there.
    """
    folder = out or run_dir(spark, "retraining")
    cleaned = ingest.cleaned_sources(spark, base)
    table = ingest.validated_training(cleaned)
    cleaned.write.mode("errorifexists").parquet(f"{folder}/fused")
    table.write.mode("errorifexists").parquet(f"{folder}/training")
    return _report(spark, fit(spark.read.parquet(f"{folder}/training")), f"{folder}/bundle", f"{folder}/training")


def train_then_score_new_days(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train on past days, save the bundle, load it again and score the newest year of days.

    Under ``out`` (a new run folder by default): the model ``bundle`` and the
    ``scored`` table, one row per new day as delivered. A missing feature scores
    like its median over the past days.
    """
    folder = out or run_dir(spark, "new_days")
    days = read_table(spark, base, "labelled_days")
    save_bundle(spark, fit_past_days(days), f"{folder}/bundle", "labelled_days before the newest year")
    loaded = ModelBundle.load(spark, f"{folder}/bundle")
    predict_irrigation(newest_year(days)[1], loaded.classifier, loaded.regressor) \
        .select("site_id", "date", *SCORE_COLUMNS).write.mode("errorifexists").parquet(f"{folder}/scored")
    return spark.read.parquet(f"{folder}/scored")


def next_version(spark: SparkSession, base: str, released: int = 0) -> int:
    """One above the highest version stored or released so far."""
    return max(read_table(spark, base, "model_cards").agg(F.max("version")).first()[0], released) + 1


def write_release(spark: SparkSession, base: str, fitted: Trained, folder: str, test_rows: int, version: int) -> None:
    """Write the stored model tables with the new models added as ``version``.

    The new tables in ``folder`` have the form of the stored ones, which stay as they are.
    """
    stored = {name: read_table(spark, base, name) for name in ("model_trees", "model_cards")}
    trees, cards = [], []
    for ens, kind, p in zip(fitted.ensembles(version), ("classifier", "regressor"),
                            (training.GbtParams(), training.GbtParams(colsample=None))):
        trees += [(ens.model, version, t, tree_dump(tree, ens.features)) for t, tree in sorted(ens.trees.items())]
        params = (p.n_trees, p.max_depth, p.learning_rate, p.subsample, p.colsample, p.seed)
        cards.append((ens.model, version, kind, ens.link, ens.base_margin, ens.comparison, ens.features, ens.mean,
                      ens.scale, params, dt.datetime.now(dt.timezone.utc), fitted.rows.count(), test_rows, None))
    for name, rows in (("model_trees", trees), ("model_cards", cards)):
        both = stored[name].unionByName(spark.createDataFrame(rows, TABLE_SCHEMAS[name]))
        both.coalesce(1).write.mode("errorifexists").parquet(table_path(folder, name))


def model_release(spark: SparkSession, base: str, releases: str | None = None) -> DataFrame:
    """Whether newly trained models replace version 1, judged on the newest year of labelled days.

    The new models, trained on all earlier days, are released when their accuracy
    is higher and their volume error (RMSE) lower. They are then the current version under
    ``releases`` (a new run folder by default). One row per bundle and metric.
    """
    days = read_table(spark, base, "labelled_days")
    fitted = fit_past_days(days)
    test = newest_year(days)[1].filter(F.col("pump_status").isin(0, 1) & F.col("irrigation_volume").isNotNull())
    found = {name: model_quality(predict_irrigation(test, *models)).first().asDict()
             for name, models in (("stored", bundle_version(spark, base)), ("new", fitted.ensembles()))}
    old, new = found["stored"], found["new"]
    released = bool(new["rows"]) and new["accuracy"] > old["accuracy"] and new["rmse"] < old["rmse"]
    if released:
        folder = releases or run_dir(spark, "releases")
        version = next_version(spark, base, (current_release(spark, folder) or (0,))[0])
        path = publish(spark, folder, version, lambda path: write_release(spark, base, fitted, path, new["rows"], version))
        log.info("released version %d to %s", version, path)
    rows = [(bundle, metric, None if values[metric] is None else float(values[metric]), released)
            for bundle, values in found.items() for metric in ("rows", *CLASS_METRICS, *VOLUME_METRICS)]
    return spark.createDataFrame(rows, "bundle STRING, metric STRING, value DOUBLE, released BOOLEAN")


def score_with_current(spark: SparkSession, base: str, releases: str, out: str | None = None) -> DataFrame:
    """Score every labelled day with the models released last under ``releases``, or version 1 if none were.

    The scored table goes to ``out`` (a new run folder by default); its column ``version`` tells which models were used.
    """
    version, tables = current_release(spark, releases) or (1, base)
    scored = predict_irrigation(read_table(spark, base, "labelled_days"), *bundle_version(spark, tables, version))
    path = out or f"{run_dir(spark, 'scored_days')}/scored"
    scored.select("site_id", "date", F.lit(version).alias("version"), *SCORE_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def current_model_scoring(spark: SparkSession, base: str, releases: str | None = None) -> DataFrame:
    """Release newly trained models if they are better, then score every day with the current ones."""
    folder = releases or run_dir(spark, "releases")
    model_release(spark, base, folder)
    return score_with_current(spark, base, folder)
