"""Score any table with a saved model bundle: what-if scenarios, errors against labels, parity of two bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.functions.advisory import advisory_tags, run_minutes
from agrospark.operators.labels import class_kc
from agrospark.operators.scoring import predict_irrigation
from agrospark.sources.bundle import ModelBundle

SCORE_COLUMNS = ["pump_status_pred", "confidence", "irrigation_volume_pred", "raw_volume"]


def score_scenarios(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """``df`` with decision, confidence, volume, run_minutes, class_kc and advisory tags.

    Each row is a scenario with the columns ETo, VPD, soil_moisture, soil_temp and categorie; a class outside
    1-3 (or null) is scored as class 2.
    """
    known = F.when(F.col("categorie").isin(1, 2, 3), F.col("categorie")).otherwise(F.lit(2))
    scored = predict_irrigation(df.withColumn("categorie", known), bundle.classifier, bundle.regressor)
    on = F.col("pump_status_pred") == 1
    return scored.withColumns({
        "decision": F.when(on, F.lit("ON")).otherwise(F.lit("OFF")),
        "volume": F.col("irrigation_volume_pred"),
        "run_minutes": run_minutes("irrigation_volume_pred"),
        "class_kc": class_kc("categorie"),
        "tags": advisory_tags("ETo", "VPD", "soil_moisture", "soil_temp", on, "irrigation_volume_pred"),
    }).drop("pump_status_pred", "irrigation_volume_pred", "raw_volume")


def prediction_errors(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Rows of ``df`` with both labels, their predictions, status_match and volume_abs_error."""
    labelled = df.filter(F.col("pump_status").isNotNull() & F.col("irrigation_volume").isNotNull())
    return predict_irrigation(labelled, bundle.classifier, bundle.regressor).withColumns({
        "status_match": F.col("pump_status") == F.col("pump_status_pred"),
        "volume_abs_error": F.abs(F.col("irrigation_volume") - F.col("irrigation_volume_pred"))})


def scoring_parity(df: DataFrame, bundle: ModelBundle, other: ModelBundle) -> DataFrame:
    """One row that compares two bundles over ``df``: decision mismatches and volume gaps."""
    one = predict_irrigation(df, bundle.classifier, bundle.regressor).select(
        *df.columns, *[F.col(c).alias(f"{c}_1") for c in SCORE_COLUMNS])
    both = predict_irrigation(one, other.classifier, other.regressor)
    gap = F.abs(F.col("irrigation_volume_pred_1") - F.col("irrigation_volume_pred"))
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pump_status_pred_1") != F.col("pump_status_pred")).alias("status_mismatches"),
        F.max(gap).alias("max_volume_gap"), F.avg(gap).alias("mean_volume_gap"),
        F.max(F.abs(F.col("raw_volume_1") - F.col("raw_volume"))).alias("max_raw_gap"))
