"""Standardization and tree-ensemble scoring, for batch tables and streams alike.

A fitted ensemble is a small, bounded artefact (trees x nodes, independent of
the data size). It is loaded on the driver once and compiled into one nested
``CASE`` expression per tree, so scoring runs inside whole-stage code
generation on every executor. Ensembles that together outgrow one generated method are
scored by leaf masks in Arrow batches, with the same numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrospark.functions.expr import clip, col
from agrospark.operators.leaf_masks import LeafMasks, can_mask
from agrospark.schema import FEATURES, VOLUME_RANGE

# Tree nodes that one generated method holds; Java compiles no method beyond 64 KB.
GENERATED_NODES = 1600


@dataclass
class Node:
    node_id: int
    is_leaf: bool
    feature: int | None = None
    threshold: float | None = None
    leaf_value: float | None = None
    left: int | None = None
    right: int | None = None
    missing: int | None = None


@dataclass
class Ensemble:
    """Trees plus everything needed to score them: scaler, intercept, link, comparison."""
    model: str
    version: int
    link: str
    base_margin: float
    comparison: str
    features: list[str]
    mean: list[float]
    scale: list[float]
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    def node_rows(self) -> list[tuple]:
        rows = []
        for tree_id in sorted(self.trees):
            for node_id in sorted(self.trees[tree_id]):
                n = self.trees[tree_id][node_id]
                rows.append((self.model, self.version, tree_id, n.node_id, n.is_leaf, n.feature,
                             n.threshold, n.leaf_value, n.left, n.right, n.missing))
        return rows


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature over non-null values.

    A zero or undefined deviation becomes scale 1. One row per feature with its
    position, in one aggregation pass.
    """
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"__m_{f}"), F.stddev_pop(x).alias(f"__s_{f}")]
    stats = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"),
                 F.col(f"__m_{f}").alias("mean"),
                 F.when(F.col(f"__s_{f}").isNull() | (F.col(f"__s_{f}") == 0), F.lit(1.0))
                 .otherwise(F.col(f"__s_{f}")).alias("scale"))
        for i, f in enumerate(features)])).alias("__r")
    return stats.select(rows).select("__r.*")


def apply_scaler(df: DataFrame, scaler_rows: Sequence[tuple[str, float, float]],
                 suffix: str = "") -> DataFrame:
    """(x - mean)/scale for each (feature, mean, scale); null stays null."""
    return df.withColumns({f"{f}{suffix}": (F.col(f).cast("double") - F.lit(m)) / F.lit(s)
                           for f, m, s in scaler_rows})


def load_ensembles(nodes: DataFrame, cards: DataFrame) -> dict[tuple[str, int], Ensemble]:
    """Collect model cards and their node tables (bounded by model size) into ensembles."""
    out: dict[tuple[str, int], Ensemble] = {}
    for c in cards.dropDuplicates(["model", "version"]).collect():
        out[(c["model"], c["version"])] = Ensemble(
            model=c["model"], version=c["version"], link=c["link"],
            base_margin=float(c["base_margin"]) if c["base_margin"] is not None else 0.0,
            comparison=c["comparison"] or "<", features=list(c["features"]),
            mean=[float(v) for v in c["feature_mean"]], scale=[float(v) for v in c["feature_scale"]])
    for r in nodes.collect():
        ens = out.get((r["model"], r["version"]))
        if ens is None:
            continue
        ens.trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            node_id=r["node_id"], is_leaf=r["is_leaf"], feature=r["feature"], threshold=r["threshold"],
            leaf_value=r["leaf_value"], left=r["left"], right=r["right"], missing=r["missing"])
    return out


def scaled_inputs(ens: Ensemble, inputs: Mapping[str, Column] | None = None) -> list[Column]:
    """Standardized feature columns in the ensemble's feature order."""
    cols = []
    for i, f in enumerate(ens.features):
        x = (inputs or {}).get(f, F.col(f))
        cols.append((col(x).cast("double") - F.lit(ens.mean[i])) / F.lit(ens.scale[i]))
    return cols


def _num(x: float) -> str:
    """A double literal in Spark SQL that parses back to exactly ``x``."""
    text = repr(float(x))
    if text in ("inf", "-inf", "nan"):
        return f"CAST('{text}' AS DOUBLE)"
    return f"{text}D"


def tree_sql(tree: Mapping[int, Node], z: Sequence[str], comparison: str = "<") -> str:
    """One tree as a nested SQL CASE over the scaled feature columns ``z``.

    The missing branch is folded into the split condition (a null value
    follows ``missing``), so the expression has one branch per node.
    """

    def walk(node_id: int) -> str:
        n = tree[node_id]
        if n.is_leaf:
            return _num(n.leaf_value)
        x = f"`{z[n.feature]}`"
        go_left = f"{x} {'<=' if comparison == '<=' else '<'} {_num(n.threshold)}"
        if n.missing == n.left:
            go_left = f"({x} IS NULL OR {go_left})"
        elif n.missing is not None and n.missing != n.right:
            return (f"CASE WHEN {x} IS NULL THEN {walk(n.missing)} WHEN {go_left} THEN {walk(n.left)} "
                    f"ELSE {walk(n.right)} END")
        return f"CASE WHEN {go_left} THEN {walk(n.left)} ELSE {walk(n.right)} END"

    return walk(0)


def margin_sql(ens: Ensemble, z: Sequence[str]) -> str:
    """Intercept plus the sum of the reached leaves of every tree, as one SQL expression."""
    parts = [_num(ens.base_margin)] + [f"({tree_sql(ens.trees[t], z, ens.comparison)})" for t in sorted(ens.trees)]
    return " + ".join(parts)


def leaf_values(df: DataFrame, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Add, for each ensemble, the array of the leaf values that a row reaches, in order of tree_id."""
    scaled, arrays = {}, {}
    for name, ens in ensembles.items():
        z = [f"__z_{name}_{i}" for i in range(len(ens.features))]
        scaled |= dict(zip(z, scaled_inputs(ens)))
        arrays[name] = F.expr("array(" + ", ".join(tree_sql(ens.trees[t], z, ens.comparison) for t in sorted(ens.trees)) + ")")
    return df.withColumns(scaled).withColumns(arrays).drop(*scaled)


def with_margin(df: DataFrame, ens: Ensemble, name: str,
                inputs: Mapping[str, Column] | None = None) -> DataFrame:
    """Add the ensemble's margin as ``name``."""
    return with_margins(df, {name: ens}, inputs)


def with_margins(df: DataFrame, ensembles: Mapping[str, Ensemble],
                 inputs: Mapping[str, Column] | None = None) -> DataFrame:
    """Add one margin column per ensemble in one projection."""
    if sum(map(node_count, ensembles.values())) > GENERATED_NODES and all(map(can_mask, ensembles.values())):
        return _with_masked_margins(df, ensembles, inputs or {})
    return _with_conditions(df, ensembles, inputs)


def node_count(ens: Ensemble) -> int:
    return sum(map(len, ens.trees.values()))


def _with_conditions(df: DataFrame, ensembles: Mapping[str, Ensemble], inputs: Mapping[str, Column] | None) -> DataFrame:
    scaled, sql = {}, {}
    for name, ens in ensembles.items():
        z = [f"__z_{name}_{i}" for i in range(len(ens.features))]
        scaled |= dict(zip(z, scaled_inputs(ens, inputs)))
        sql[name] = F.expr(margin_sql(ens, z))
    return df.withColumns(scaled).withColumns(sql).drop(*scaled)


def _with_masked_margins(df: DataFrame, ensembles: Mapping[str, Ensemble], inputs: Mapping[str, Column]) -> DataFrame:
    features = list(dict.fromkeys(f for ens in ensembles.values() for f in ens.features))
    places = [[features.index(f) for f in ens.features] for ens in ensembles.values()]
    scorers = [LeafMasks(ens) for ens in ensembles.values()]

    @F.arrow_udf("struct<" + ", ".join(f"m{i}: double" for i in range(len(scorers))) + ">")
    def margins(row: pa.Array) -> pa.Array:
        columns = row.flatten()
        missing = [c.is_null().to_numpy(zero_copy_only=False) for c in columns]
        values = [c.fill_null(0.0).to_numpy() for c in columns]
        found = [s.margins([values[i] for i in own], [missing[i] for i in own]) for s, own in zip(scorers, places)]
        return pa.StructArray.from_arrays([pa.array(m) for m in found], [f"m{i}" for i in range(len(found))])

    row = F.struct(*(col(inputs.get(f, F.col(f))).cast("double").alias(f"x{i}") for i, f in enumerate(features)))
    return df.withColumn("__margins", margins(row)).withColumns(
        {name: F.col(f"__margins.m{i}") for i, name in enumerate(ensembles)}).drop("__margins")


def probability_expr(ens: Ensemble, margin: Column) -> Column:
    if ens.link == "logistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return F.lit(None).cast("double")


def predict_irrigation(df: DataFrame, classifier: Ensemble | None, regressor: Ensemble,
                       inputs: Mapping[str, Column] | None = None) -> DataFrame:
    """Pump decision, confidence, gated and clipped volume, and raw volume.

    ON at probability >= 0.5; confidence is the chosen class's probability.
    Volume is 0 when OFF and the raw regressor output clipped to [0, 15]
    otherwise. Without a classifier the volume is only clipped.
    """
    if classifier is None:
        clipped = clip(F.col("raw_volume"), VOLUME_RANGE[0], VOLUME_RANGE[1])
        return with_margin(df, regressor, "raw_volume", inputs).withColumns({"pump_status_pred": F.lit(None).cast("int"),
                                "confidence": F.lit(None).cast("double"),
                                "irrigation_volume_pred": clipped})
    return decide(with_margins(df, {"raw_volume": regressor, "__margin": classifier}, inputs), classifier)


def decide(out: DataFrame, classifier: Ensemble) -> DataFrame:
    """Decision, confidence and volume from the columns ``__margin`` (of ``classifier``) and ``raw_volume``."""
    clipped = clip(F.col("raw_volume"), VOLUME_RANGE[0], VOLUME_RANGE[1])
    out = out.withColumn("__p", probability_expr(classifier, F.col("__margin"))).drop("__margin")
    on = F.col("__p") >= 0.5
    return out.withColumns({
        "pump_status_pred": F.when(on, F.lit(1)).otherwise(F.lit(0)),
        "confidence": F.when(on, F.col("__p")).otherwise(F.lit(1.0) - F.col("__p")),
        "irrigation_volume_pred": F.when(on, clipped).otherwise(F.lit(0.0)),
    }).drop("__p")
