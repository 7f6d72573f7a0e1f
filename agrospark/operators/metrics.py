"""Evaluation metrics as single-pass aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.functions.expr import ratio_or_zero


def classification_metrics(df: DataFrame, label: str = "pump_status", pred: str = "pump_status_pred",
                           by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1, overall and per ``by`` group.

    Uses a rollup, so the overall row and the group rows come from one
    aggregation; ``is_total`` tells them apart (a null group value is a group of
    its own). A zero denominator gives 0.
    """
    by = list(by)
    y, p = F.col(label), F.col(pred)
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(y == p).alias("__hit"),
            F.count_if((y == 1) & (p == 1)).alias("__tp"),
            F.count_if(p == 1).alias("__pp"),
            F.count_if(y == 1).alias("__ap")]
    if by:
        grouped = df.rollup(*by).agg(*aggs, F.grouping_id().alias("__gid"))
        grouped = grouped.withColumn("is_total", F.col("__gid") > 0)
    else:
        grouped = df.agg(*aggs).withColumn("is_total", F.lit(True))
    precision = ratio_or_zero("__tp", "__pp")
    recall = ratio_or_zero("__tp", "__ap")
    out = grouped.withColumns({
        "accuracy": ratio_or_zero("__hit", "rows"),
        "precision": precision, "recall": recall})
    out = out.withColumn("f1", ratio_or_zero(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))
    return out.select("is_total", *by, "rows", "accuracy", "precision", "recall", "f1")


def confusion_matrix(df: DataFrame, label: str = "pump_status", pred: str = "pump_status_pred",
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts of every (actual, predicted) pair, zero cells included."""
    pairs = [(a, p) for a in classes for p in classes]
    counts = df.agg(*[F.count_if((F.col(label) == a) & (F.col(pred) == p)).alias(f"__{a}_{p}")
                      for a, p in pairs])
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"__{a}_{p}").alias("rows"))
        for a, p in pairs])).alias("__c")
    return counts.select(cells).select("__c.*")


def regression_metrics(df: DataFrame, label: str = "irrigation_volume",
                       pred: str = "irrigation_volume_pred", by: Sequence[str] = ()) -> DataFrame:
    """Rows, R2, MAE and RMSE of ``pred`` against ``label``; R2 is null for a constant label."""
    by = list(by)
    e = F.col(label) - F.col(pred)
    g = df.groupBy(*by) if by else df.groupBy()
    out = g.agg(F.count(F.lit(1)).alias("rows"),
                F.avg(F.abs(e)).alias("mae"),
                F.avg(e * e).alias("__mse"),
                F.var_pop(label).alias("__var"))
    r2 = F.when((F.col("__var") > 0) & (F.col("rows") > 0), F.lit(1.0) - F.col("__mse") / F.col("__var"))
    return out.select(*by, "rows", r2.alias("r2"), "mae", F.sqrt("__mse").alias("rmse"))
