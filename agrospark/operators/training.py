"""Training the pump classifier and volume regressor with MLlib boosted trees.

MLlib fits the trees on the executors (split statistics are aggregated per
level), so training scales with the cluster. A fitted model is saved through
MLlib's own writer and its Parquet node data is turned into the node table
used everywhere else, so one scorer serves trained, imported and reloaded
models alike.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrospark.operators import clean
from agrospark.operators.sampling import stratified_split
from agrospark.operators.scoring import Ensemble, Node, apply_scaler, fit_scaler
from agrospark.operators.stats import exact_medians
from agrospark.schema import FEATURES

VECTOR = "features_scaled"
# Training rows from which a table is spread over the cores, and rows that one task reads at most.
SPREAD_ROWS = 50_000
TASK_ROWS = 500_000


@dataclass
class GbtParams:
    """Boosting settings: 100 trees of depth 4, rate 0.05, row and column sampling 0.8."""
    n_trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float | None = 0.8
    seed: int = 42


def feature_medians(df: DataFrame) -> dict[str, float]:
    """Whole-table median of each model feature (one number per feature); classes truncated to whole numbers."""
    found = exact_medians(df, FEATURES).first().asDict()
    return {f: float(int(m)) if f == "categorie" else m for f, m in found.items() if m is not None}


def typed_days(df: DataFrame) -> DataFrame:
    """Training rows under the standard column names and types."""
    checked = clean.canonical_columns(df, required=[*FEATURES, "pump_status", "irrigation_volume"])
    return clean.coerce_types(checked, int_cols=["categorie", "pump_status"],
                              double_cols=[f for f in FEATURES if f != "categorie"] + ["irrigation_volume"])


def with_labels(df: DataFrame) -> DataFrame:
    """Rows with both labels; the volume of OFF rows is 0."""
    labelled = df.dropna(subset=["pump_status", "irrigation_volume"]).filter(F.col("pump_status").isin(0, 1))
    return labelled.withColumn(
        "irrigation_volume", F.when(F.col("pump_status") == 0, F.lit(0.0)).otherwise(F.col("irrigation_volume")))


def clean_for_training(df: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Impute features with whole-table medians, drop rows without labels, zero OFF volumes.

    Returns the rows and the medians. Raises when either class is absent afterwards.
    """
    typed = typed_days(df)
    medians = feature_medians(typed)
    fixed = with_labels(typed.fillna(medians) if medians else typed)
    counts = fixed.agg(F.count_if(F.col("pump_status") == 0).alias("off"),
                       F.count_if(F.col("pump_status") == 1).alias("on")).first()
    if not counts["off"] or not counts["on"]:
        raise ValueError(f"training needs both classes, found OFF={counts['off']} ON={counts['on']}")
    return fixed, medians


def scaler_rows(scaler: DataFrame) -> list[tuple[str, float, float]]:
    """The fitted scaler (one row per feature, bounded by the feature count) as tuples."""
    return [(r["feature"], float(r["mean"]) if r["mean"] is not None else 0.0, float(r["scale"]))
            for r in scaler.orderBy("position").collect()]


def prepare(df: DataFrame, seed: int = 42, test_size: float = 0.2) \
        -> tuple[DataFrame, list[tuple[str, float, float]], dict[str, float]]:
    """Cleaned, scaled and split rows (``split`` column), the scaler and the medians.

    With ``test_size`` 0 every row is a training row.
    """
    cleaned, medians = clean_for_training(df)
    scaler = scaler_rows(fit_scaler(cleaned, FEATURES))
    # Split first: the last bits of scaled values depend on the order of summing, and the split on every bit.
    split = stratified_split(cleaned, "pump_status", test_size=test_size, seed=seed) if test_size \
        else cleaned.withColumn("split", F.lit("train"))
    scaled = apply_scaler(split, scaler, suffix="_z")
    assembled = VectorAssembler(inputCols=[f"{f}_z" for f in FEATURES], outputCol=VECTOR).transform(scaled)
    return assembled, scaler, medians


def even_parts(spark: SparkSession, rows: int) -> int:
    """Number of equal parts in which all cores share the work on so many rows; 1 for a small table."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores * math.ceil(rows / (cores * TASK_ROWS)), math.ceil(rows / SPREAD_ROWS)))


def spread_evenly(train: DataFrame, label: str) -> DataFrame:
    """Features and label in parts of equal size, so that all cores share the work of every tree level.

    MLlib keeps the parts it is given for all trees, and each level waits for the largest one. Small tables stay as they are.
    """
    rows = train.select(VECTOR, F.col(label).cast("double").alias(label))
    number = rows.count()
    if number <= SPREAD_ROWS:
        return rows
    return rows.repartition(even_parts(train.sparkSession, number))


def fit_classifier(train: DataFrame, p: GbtParams = GbtParams()) -> GBTClassificationModel:
    est = GBTClassifier(featuresCol=VECTOR, labelCol="pump_status", maxIter=p.n_trees, maxDepth=p.max_depth,
                        stepSize=p.learning_rate, subsamplingRate=p.subsample, seed=p.seed,
                        featureSubsetStrategy=str(p.colsample) if p.colsample else "all",
                        lossType="logistic")
    return est.fit(spread_evenly(train, "pump_status"))


def fit_regressor(train: DataFrame, p: GbtParams = GbtParams(colsample=None)) -> GBTRegressionModel:
    est = GBTRegressor(featuresCol=VECTOR, labelCol="irrigation_volume", maxIter=p.n_trees,
                       maxDepth=p.max_depth, stepSize=p.learning_rate, subsamplingRate=p.subsample,
                       seed=p.seed, featureSubsetStrategy=str(p.colsample) if p.colsample else "all",
                       lossType="squared")
    return est.fit(spread_evenly(train, "irrigation_volume"))


NODE_DDL = ("tree_id INT, node_id INT, is_leaf BOOLEAN, feature INT, threshold DOUBLE, "
            "leaf_value DOUBLE, left INT, right INT")


def model_nodes(spark: SparkSession, model, path: str, classifier: bool) -> DataFrame:
    """Node rows of a fitted MLlib ensemble, read from its saved Parquet node data.

    MLlib numbers nodes in pre-order and sends a value left when it is at most
    the threshold; the threshold is moved to the next double so that "left
    when value < threshold" selects the same rows. Leaves carry the tree weight
    (and, for the classifier, MLlib's factor 2 inside the logistic link), so
    the margin is the plain sum of the reached leaves. The node data is
    bounded by the model size (trees x nodes), whatever the training data size.
    """
    model.write().save(path)
    weights = list(model.treeWeights)
    factor = 2.0 if classifier else 1.0
    rows = []
    for r in spark.read.parquet(f"{path}/data").collect():
        nd = r["nodeData"]
        leaf = nd["leftChild"] < 0
        w = weights[r["treeID"]] * factor
        rows.append((
            int(r["treeID"]), int(nd["id"]), bool(leaf),
            None if leaf else int(nd["split"]["featureIndex"]),
            None if leaf else math.nextafter(float(nd["split"]["leftCategoriesOrThreshold"][0]), math.inf),
            float(nd["prediction"]) * w if leaf else None,
            None if leaf else int(nd["leftChild"]),
            None if leaf else int(nd["rightChild"])))
    rows.sort(key=lambda x: (x[0], x[1]))
    return spark.createDataFrame(rows, NODE_DDL)


def to_ensemble(nodes: DataFrame, model: str, link: str, scaler: list[tuple[str, float, float]],
                medians: Mapping[str, float], version: int = 0) -> Ensemble:
    """An :class:`Ensemble` from a node table (bounded by model size, collected once).

    The missing branch of each split is the one that the feature's median takes,
    so a null scores like the median it was replaced by in training.
    """
    ens = Ensemble(model=model, version=version, link=link, base_margin=0.0, comparison="<",
                   features=[f for f, _, _ in scaler], mean=[m for _, m, _ in scaler],
                   scale=[s for _, _, s in scaler])
    typical = [(medians.get(f, m) - m) / s for f, m, s in scaler]
    for r in nodes.collect():
        missing = None if r["is_leaf"] else r["left"] if typical[r["feature"]] < r["threshold"] else r["right"]
        ens.trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            node_id=r["node_id"], is_leaf=r["is_leaf"], feature=r["feature"], threshold=r["threshold"],
            leaf_value=r["leaf_value"], left=r["left"], right=r["right"], missing=missing)
    return ens


def importance_rows(model, features=FEATURES) -> list[tuple[str, float, int]]:
    """(feature, importance, rank): importances sum to 1 (all 0 without splits); ties keep feature order."""
    imp = model.featureImportances.toArray().tolist()
    total = sum(imp)
    imp = [x / total if total > 0 else 0.0 for x in imp]
    order = sorted(range(len(features)), key=lambda i: (-imp[i], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    return [(features[i], float(imp[i]), ranks[i]) for i in range(len(features))]
