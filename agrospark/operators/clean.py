"""Cleaning and repair operators for daily tables.

Every repair keeps nulls: a comparison with a null value never triggers a
repair, and each repair adds a boolean flag so audits can count corrections.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrospark.functions import keyed_random
from agrospark.functions.agromet import hargreaves_eto, vapour_pressure_deficit
from agrospark.functions.expr import clip, nan_to_null
from agrospark.operators.ordered import attach_stats
from agrospark.operators.stats import approx_medians, exact_medians


def flag(cond: Column) -> Column:
    """A condition that reads false where it is null."""
    return F.coalesce(cond, F.lit(False))


def canonical_columns(df: DataFrame, mapping: Mapping[str, str] | None = None,
                      required: Sequence[str] = (), keep: Sequence[str] | None = None) -> DataFrame:
    """Rename source columns to their canonical names, check required ones, optionally project.

    A required column missing after renaming is an error naming every absent column.
    """
    renames = {k: v for k, v in (mapping or {}).items() if k in df.columns}
    out = df.withColumnsRenamed(renames) if renames else df
    missing = [c for c in required if c not in out.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return out.select(*keep) if keep is not None else out


def coerce_types(df: DataFrame, int_cols: Sequence[str] = ("categorie", "pump_status"),
                 double_cols: Sequence[str] = ()) -> DataFrame:
    """Integer columns truncated toward zero, the others numeric; text that is not a number,
    NaN and out-of-range values become null."""
    out = {}
    for c in double_cols:
        if c in df.columns:
            out[c] = nan_to_null(F.col(c).try_cast("double"))
    for c in int_cols:
        if c in df.columns:
            out[c] = nan_to_null(F.col(c).try_cast("double")).try_cast("int")
    return df.withColumns(out) if out else df


def clip_ranges(df: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Clip each listed column present in ``df`` to its (low, high) range."""
    present = [c for c in ranges if c in df.columns]
    return df.withColumns({c: clip(c, ranges[c][0], ranges[c][1]) for c in present})


def clip_between(df: DataFrame, column: str, lo_col: str, hi_col: str) -> DataFrame:
    """Clip ``column`` to the row's own bounds; a null bound is skipped."""
    return df.withColumn(column, clip(column, F.col(lo_col), F.col(hi_col)))


def rescale_fraction(df: DataFrame, column: str = "soil_moisture", by: Sequence[str] = ("site_id",),
                     threshold: float = 10.0, flag_col: str | None = "rescaled") -> DataFrame:
    """Multiply a group's column by 100 when its largest value is below ``threshold``.

    A single value at or above the threshold keeps the whole group unchanged;
    a group with no value is unchanged.
    """
    by = list(by)
    stats = (df.groupBy(*by) if by else df.groupBy()).agg(F.max(column).alias("__max"))
    joined = attach_stats(df, stats, by)
    scale = flag(F.col("__max") < threshold)
    out = joined.withColumn(column, F.when(scale, F.col(column) * 100.0).otherwise(F.col(column)))
    if flag_col:
        out = out.withColumn(flag_col, scale)
    return out.drop("__max")


def repair_temperature_order(df: DataFrame) -> DataFrame:
    """Where tmin > tmean or tmean > tmax, set tmean to (tmin + tmax)/2."""
    bad = flag((F.col("tmin") > F.col("tmean")) | (F.col("tmean") > F.col("tmax")))
    bad = bad & F.col("tmin").isNotNull() & F.col("tmean").isNotNull() & F.col("tmax").isNotNull()
    return df.withColumn("tmean_repaired", bad).withColumn(
        "tmean", F.when(bad, (F.col("tmin") + F.col("tmax")) / 2.0).otherwise(F.col("tmean")))


def repair_eto(df: DataFrame, tol: float = 3.0, ra_factor: float = 1.0) -> DataFrame:
    """Replace ETo by its Hargreaves value (clipped to [0.5, 12]) when they differ by more than ``tol``."""
    expected = clip(hargreaves_eto("tmin", "tmax", "tmean", "Ra", ra_factor), 0.5, 12.0)
    bad = flag(F.abs(F.col("ETo") - expected) > tol)
    return df.withColumn("eto_repaired", bad).withColumn(
        "ETo", F.when(bad, expected).otherwise(F.col("ETo")))


def repair_vpd(df: DataFrame, tol: float = 1.5) -> DataFrame:
    """Replace VPD by its formula value (clipped to [0.1, 5]) when they differ by more than ``tol``."""
    expected = clip(vapour_pressure_deficit("tmean", "humidite"), 0.1, 5.0)
    bad = flag(F.abs(F.col("VPD") - expected) > tol)
    return df.withColumn("vpd_repaired", bad).withColumn(
        "VPD", F.when(bad, expected).otherwise(F.col("VPD")))


def repair_physical(df: DataFrame, ra_factor: float = 1.0) -> DataFrame:
    """Temperature order, then ETo, then VPD repairs, in that order."""
    return repair_vpd(repair_eto(repair_temperature_order(df), ra_factor=ra_factor))


def repair_soil_temp(df: DataFrame, tol: float = 10.0, seed: int = 42,
                     key_cols: Sequence[str] | None = None) -> DataFrame:
    """Replace soil temperature far from the air mean by clip(tmean + N(0, 2), 5, 40).

    The noise is keyed by ``key_cols`` (by default every column of the row), so
    a row gets the same draw on any partitioning.
    """
    keys = list(key_cols) if key_cols is not None else list(df.columns)
    bad = flag(F.abs(F.col("soil_temp") - F.col("tmean")) > tol)
    noise = keyed_random.normal(seed, "soil_temp", *keys, sd=2.0)
    return df.withColumn("repaired_soil_temp", bad).withColumn(
        "soil_temp", F.when(bad, clip(F.col("tmean") + noise, 5.0, 40.0)).otherwise(F.col("soil_temp")))


def repair_labels(df: DataFrame, on_rule: bool = True) -> DataFrame:
    """OFF with volume > 0 gets 0; ON with volume 0 gets clip(0.8 ETo, 2, 8).

    Adds ``off_fixed`` and ``on_fixed``. The status itself never changes.
    """
    status, vol = F.col("pump_status"), F.col("irrigation_volume")
    off_fix = flag((status == 0) & (vol > 0))
    on_fix = flag((status == 1) & (vol == 0)) if on_rule else F.lit(False)
    out = df.withColumns({"off_fixed": off_fix, "on_fixed": on_fix})
    return out.withColumn(
        "irrigation_volume",
        F.when(F.col("off_fixed"), F.lit(0.0))
        .when(F.col("on_fixed"), clip(F.col("ETo") * 0.8, 2.0, 8.0))
        .otherwise(vol))


def impute_median(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                  exact: bool = True, int_cols: Sequence[str] = ("categorie",),
                  accuracy: int = 10000) -> DataFrame:
    """Fill nulls of each column with its median over non-null values, per ``by`` group.

    Integer columns take the median truncated toward zero. ``exact=False``
    uses an approximate median whose rank error is at most n/accuracy.
    """
    by = list(by)
    cols = list(cols)
    meds = exact_medians(df, cols, by, accuracy) if exact else approx_medians(df, cols, by, accuracy)
    meds = meds.select(*by, *[F.col(c).alias(f"__med_{c}") for c in cols])
    joined = attach_stats(df, meds, by)
    fills = {}
    for c in cols:
        med = F.col(f"__med_{c}")
        if c in int_cols:
            med = med.cast("int")
        fills[c] = F.coalesce(F.col(c), med.cast(dict(df.dtypes)[c]))
    return joined.withColumns(fills).drop(*[f"__med_{c}" for c in cols])


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def seasonal_moisture(seed: int, eto: Column, mean_eto: Column, date: Column,
                      keys: Sequence) -> Column:
    """40 - 1.5 (ETo - mean ETo) + 15 sin(2 pi J/365 - pi/2) + N(0, 5), clipped to [10, 70]."""
    j = F.dayofyear(date).cast("double")
    season = F.lit(15.0) * F.sin(F.lit(2 * math.pi) * j / 365.0 - F.lit(math.pi / 2))
    noise = keyed_random.normal(seed, "soil_moisture", *keys, sd=5.0)
    return clip(F.lit(40.0) - F.lit(1.5) * (eto - mean_eto) + season + noise, 10.0, 70.0)


def repair_flat_signal(df: DataFrame, column: str = "soil_moisture", by: Sequence[str] = ("site_id",),
                       seed: int = 42, min_std: float = 1.0, min_distinct: int = 20,
                       eto_col: str = "ETo", raw_eto_col: str | None = None) -> DataFrame:
    """Replace a flat series (sample std < 1 or fewer than 20 distinct values) by a seasonal estimate.

    Adds ``repaired``. The estimate uses the group's raw ETo and its mean; the
    noise is keyed by the group and the date.
    """
    by = list(by)
    raw_eto = raw_eto_col or eto_col
    stats = df.groupBy(*by).agg(
        F.stddev_samp(column).alias("__sd"),
        F.count_distinct(column).alias("__nd"),
        F.avg(raw_eto).alias("__mean_eto"))
    joined = attach_stats(df, stats, by)
    flat = flag(F.col("__sd") < min_std) | (F.col("__nd") < min_distinct)
    estimate = seasonal_moisture(seed, F.col(raw_eto), F.col("__mean_eto"), F.col("date"),
                                 [*by, "date"])
    return joined.withColumn("repaired", flat).withColumn(
        column, F.when(flat, estimate).otherwise(F.col(column))).drop("__sd", "__nd", "__mean_eto")
