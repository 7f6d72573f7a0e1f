"""Irrigation-need scores and pump and volume labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrospark.functions.expr import clip, col
from agrospark.operators.ordered import attach_stats
from agrospark.operators.stats import COLUMN, VALUE, exact_median_long
from agrospark.schema import CROP_CLASSES, VOLUME_RANGE

# Weights of the need score: drier soil, higher ETo, warmer air and drier air raise the need.
NEED_WEIGHTS = {"soil_moisture": 0.40, "ETo": 0.30, "tmean": 0.15, "VPD": 0.15}


def minmax_normalize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("site_id",),
                     suffix: str = "_n") -> DataFrame:
    """(x - min)/(max - min) per group; null when x is null or the group is constant."""
    by = list(by)
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}")]
    stats = (df.groupBy(*by) if by else df.groupBy()).agg(*aggs)
    joined = attach_stats(df, stats, by)
    out = joined.withColumns({
        f"{c}{suffix}": F.try_divide(F.col(c) - F.col(f"__min_{c}"),
                                     F.col(f"__max_{c}") - F.col(f"__min_{c}"))
        for c in cols})
    return out.drop(*[f"__min_{c}" for c in cols], *[f"__max_{c}" for c in cols])


def need_score(df: DataFrame, by: Sequence[str] = ("site_id",),
               weights: Mapping[str, float] = NEED_WEIGHTS, name: str = "need_score") -> DataFrame:
    """Weighted need score of normalized moisture (inverted), ETo, tmean and VPD."""
    norm = minmax_normalize(df, list(weights), by, suffix="__n")
    score = None
    for c, w in weights.items():
        part = F.col(f"{c}__n")
        if c == "soil_moisture":
            part = F.lit(1.0) - part
        term = F.lit(w) * part
        score = term if score is None else score + term
    return norm.withColumn(name, score).drop(*[f"{c}__n" for c in weights])


def label_pump(df: DataFrame, by: Sequence[str] = ("site_id",), score: str = "need_score",
               exact: bool = True, accuracy: int = 10000, digits: int = 9) -> DataFrame:
    """pump_status = 1 where the score, rounded, is strictly above its group median.

    The exact median is computed without gathering a group in one task; with
    ``exact=False`` an approximate median (rank error at most n/accuracy) is
    used as the threshold. Null scores give 0.
    """
    by = list(by)
    rounded = F.round(F.col(score), digits)
    long = df.select(*by, F.lit(score).alias(COLUMN), rounded.alias(VALUE)) \
        .filter(F.col(VALUE).isNotNull())
    if exact:
        med = exact_median_long(long, [*by, COLUMN], accuracy, few_groups=not by)
    else:
        g = long.groupBy(*by, COLUMN) if by else long.groupBy(COLUMN)
        med = g.agg(F.percentile_approx(VALUE, 0.5, accuracy).alias("median"))
    med = med.select(*by, F.col("median").alias("__threshold"))
    joined = attach_stats(df, med, by)
    status = F.when(rounded > F.col("__threshold"), F.lit(1)).otherwise(F.lit(0))
    return joined.withColumn("pump_status", status).drop("__threshold")


def class_kc(categorie) -> Column:
    """Crop coefficient of a water-demand class; null for other classes."""
    c = col(categorie)
    out = None
    for cls, kc, _ in CROP_CLASSES:
        out = F.when(c == cls, F.lit(kc)) if out is None else out.when(c == cls, F.lit(kc))
    return out


def class_root_depth(categorie) -> Column:
    c = col(categorie)
    out = None
    for cls, _, depth in CROP_CLASSES:
        out = F.when(c == cls, F.lit(depth)) if out is None else out.when(c == cls, F.lit(depth))
    return out


def crop_classes(spark: SparkSession) -> DataFrame:
    """The crop class dimension: categorie, class_kc, class_root_depth_cm."""
    return spark.createDataFrame(
        [(c, float(kc), int(d)) for c, kc, d in CROP_CLASSES],
        "categorie INT, class_kc DOUBLE, class_root_depth_cm INT")


def crop_lookup(df: DataFrame, crops: DataFrame) -> DataFrame:
    """Attach class Kc and root depth by a left join with the small class table.

    The class table has one row per water-demand class, so it is broadcast.
    ``known`` is true for classes found in it.
    """
    dim = crops.withColumn("known", F.lit(True))
    out = df.join(F.broadcast(dim), on="categorie", how="left")
    return out.withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def label_volume(df: DataFrame, status: str = "pump_status", eto: str = "ETo",
                 categorie: str = "categorie") -> DataFrame:
    """irrigation_volume = clip(ETo Kc, 0, 15) when ON, else 0; adds ``Kc``."""
    kc = class_kc(categorie)
    vol = clip(F.col(eto) * F.col("Kc"), VOLUME_RANGE[0], VOLUME_RANGE[1])
    return df.withColumn("Kc", kc).withColumn(
        "irrigation_volume", F.when(F.col(status) == 1, vol).otherwise(F.lit(0.0)))
