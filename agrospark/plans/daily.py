"""Jobs over the daily site tables: labelled training days and ground-station days.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrospark.functions.agromet import (RADIATION_TO_MM, extraterrestrial_radiation,
                                         hargreaves_eto, vapour_pressure_deficit)
from agrospark.operators import clean, labels, quality, sampling, series
from agrospark.operators.scoring import fit_scaler as fit_scaler_op
from agrospark.schema import DAILY_MEASURES, FEATURES, INPUT_RANGES, TRAINING_COLUMNS
from agrospark.session import materialize
from agrospark.sources.tables import read_table

PROFILE_COLUMNS = DAILY_MEASURES + ["categorie", "pump_status", "irrigation_volume"]
STATION_MEASURES = ["tmin", "tmax", "tmean", "humidite", "ETo", "soil_temp", "soil_moisture"]


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labelled_days")


def _station(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "station_daily")


# ---------------------------------------------------------------- enrichment

def agromet_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Extraterrestrial radiation, Hargreaves ETo and VPD for every station day."""
    st = _station(spark, base)
    ra = extraterrestrial_radiation("lat", "date")
    return st.select(
        "site_id", "date", ra.alias("Ra"),
        hargreaves_eto("tmin", "tmax", "tmean", ra).alias("ETo_hargreaves"),
        vapour_pressure_deficit("tmean", "humidite").alias("VPD"))


def fao_eto_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """ETo in mm/day (radiation times 0.408) beside the uncorrected value and the supplied ETo's gap."""
    st = _station(spark, base)
    ra = extraterrestrial_radiation("lat", "date")
    eto_mm = hargreaves_eto("tmin", "tmax", "tmean", ra, ra_factor=RADIATION_TO_MM)
    return st.select(
        "site_id", "date", ra.alias("Ra"),
        hargreaves_eto("tmin", "tmax", "tmean", ra).alias("ETo_hargreaves"),
        eto_mm.alias("ETo_mm"), (F.col("ETo") - eto_mm).alias("eto_gap"))


# ---------------------------------------------------------------- cleaning

def median_imputation(spark: SparkSession, base: str) -> DataFrame:
    """Fill missing model features with the exact whole-table median of each."""
    df = _labelled(spark, base)
    out = clean.impute_median(df, FEATURES, by=(), exact=True)
    return out.select("site_id", "date", *FEATURES, "pump_status", "irrigation_volume")


def median_imputation_approx(spark: SparkSession, base: str) -> DataFrame:
    """Fill missing model features with an approximate whole-table median (rank error <= n/10000)."""
    df = _labelled(spark, base)
    out = clean.impute_median(df, FEATURES, by=(), exact=False)
    return out.select("site_id", "date", *FEATURES, "pump_status", "irrigation_volume")


def range_clipping(spark: SparkSession, base: str) -> DataFrame:
    """Clip tmean to the day's raw tmin/tmax, then every input to its physical range."""
    df = _labelled(spark, base)
    out = clean.clip_ranges(clean.clip_between(df, "tmean", "tmin", "tmax"), INPUT_RANGES)
    return out.select(*TRAINING_COLUMNS)


def physical_coherence_repair(spark: SparkSession, base: str) -> DataFrame:
    """Repair out-of-order tmean, then ETo and VPD far from their formula values."""
    out = clean.repair_physical(_labelled(spark, base))
    return out.select("site_id", "date", "tmean", "ETo", "VPD",
                      "tmean_repaired", "eto_repaired", "vpd_repaired")


def soil_temp_repair(spark: SparkSession, base: str) -> DataFrame:
    """Replace soil temperatures more than 10 degrees from tmean by a keyed noisy estimate."""
    out = clean.repair_soil_temp(_labelled(spark, base))
    return out.select("site_id", "date", "tmean", "soil_temp",
                      F.col("repaired_soil_temp").alias("repaired"))


def label_coherence_repair(spark: SparkSession, base: str) -> DataFrame:
    """No water when OFF; a minimum volume when ON."""
    out = clean.repair_labels(_labelled(spark, base))
    return out.select("site_id", "date", "pump_status", "irrigation_volume", "off_fixed", "on_fixed")


def balanced_category_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Crop classes per site at random with exact 30/50/20 quotas."""
    df = _labelled(spark, base).drop("categorie")
    out = sampling.assign_categories(df, by=("site_id",), seed=42)
    return out.select("site_id", "date", "categorie")


def repair_audit(spark: SparkSession, base: str) -> DataFrame:
    """Corrections per repair rule and the rows cleaning would remove."""
    # Every rule is judged on the input row, so all flags come from one pass.
    soil = clean.flag(F.abs(F.col("soil_temp") - F.col("tmean")) > 10.0)
    flags = clean.repair_physical(_labelled(spark, base).withColumn("soil_flag", soil)).select(
        "tmean_repaired", "eto_repaired", "vpd_repaired", "soil_flag",
        clean.flag((F.col("pump_status") == 0) & (F.col("irrigation_volume") > 0)).alias("off_flag"),
        clean.flag((F.col("pump_status") == 1) & (F.col("irrigation_volume") == 0)).alias("on_flag"),
        (F.col("pump_status").isNull() | F.col("irrigation_volume").isNull()).alias("removed"))
    return quality.rule_counts(flags, {
        "tmean_order": F.col("tmean_repaired"),
        "eto": F.col("eto_repaired"),
        "vpd": F.col("vpd_repaired"),
        "soil_temp": F.col("soil_flag"),
        "off_volume": F.col("off_flag"),
        "on_volume": F.col("on_flag"),
    }, extra={"removed_rows": F.col("removed")})


# ---------------------------------------------------------------- series

def calendar_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """One row per station site and calendar day, measures filled forward then backward."""
    st = _station(spark, base)
    reduced = series.reduce_days(st, STATION_MEASURES).withColumn("observed", F.lit(True))
    spine = series.calendar_spine(st)
    days = spine.join(reduced, on=["site_id", "date"], how="left") \
        .withColumn("observed", F.coalesce(F.col("observed"), F.lit(False)))
    filled = series.fill_gaps(days, STATION_MEASURES)
    return filled.select("site_id", "date", "observed", *STATION_MEASURES)


def linear_interpolation(spark: SparkSession, base: str) -> DataFrame:
    """Training measures interpolated linearly by row position within each site."""
    reduced = series.reduce_days(_labelled(spark, base), DAILY_MEASURES)
    out = series.interpolate_linear(reduced, DAILY_MEASURES)
    return out.select("site_id", "date", *DAILY_MEASURES)


def site_day_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Calendar span, present, missing and repeated day rows per station site."""
    st = _station(spark, base)
    per_day = st.groupBy("site_id", "date").agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if(F.col("tmean").isNull()).alias("__null_tmean"))
    out = per_day.groupBy("site_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("present_days"), F.sum("__rows").alias("__rows"),
        F.sum("__null_tmean").alias("null_tmean"))
    expected = (F.datediff("last_date", "first_date") + 1).cast("long")
    return out.select(
        "site_id", "first_date", "last_date", expected.alias("expected_days"),
        F.col("present_days").cast("long"),
        (expected - F.col("present_days")).cast("long").alias("missing_days"),
        (F.col("__rows") - F.col("present_days")).cast("long").alias("extra_rows"),
        F.col("null_tmean").cast("long"))


# ---------------------------------------------------------------- labels

def _need_labels(spark: SparkSession, base: str, exact: bool) -> DataFrame:
    df = _labelled(spark, base).select("site_id", "date", "tmean", "ETo", "VPD", "soil_moisture", "categorie")
    # The scored rows feed several passes (median band, counts, labels): compute them once.
    scored = materialize(labels.need_score(df, by=("site_id",)))
    return labels.label_pump(scored, by=("site_id",), exact=exact)


def need_score_labels(spark: SparkSession, base: str) -> DataFrame:
    """Need score per site-day and ON above the site's exact median score."""
    return _need_labels(spark, base, True).select("site_id", "date", "need_score", "pump_status")


def need_score_labels_approx(spark: SparkSession, base: str) -> DataFrame:
    """Need-score labels with an approximate per-site median threshold."""
    return _need_labels(spark, base, False).select("site_id", "date", "need_score", "pump_status")


def volume_labels(spark: SparkSession, base: str) -> DataFrame:
    """Volume = clip(ETo Kc, 0, 15) on ON rows, with Kc from the water-demand class."""
    out = labels.label_volume(_labelled(spark, base))
    return out.select("site_id", "date", "categorie", "pump_status", "Kc", "irrigation_volume")


def site_irrigation_need(spark: SparkSession, base: str) -> DataFrame:
    """Days needing irrigation per site, and how much water, from need-score labels."""
    labelled = labels.label_volume(_need_labels(spark, base, True))
    on = F.col("pump_status") == 1
    out = labelled.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(on).alias("on_days"),
        F.avg(F.when(on, F.col("irrigation_volume"))).alias("__mean_on"),
        F.max(F.when(on, F.col("irrigation_volume"))).alias("__max_on"),
        F.sum("irrigation_volume").alias("__total"))
    return out.select(
        "site_id", "days", "on_days", (F.col("on_days") / F.col("days")).alias("on_share"),
        F.coalesce("__mean_on", F.lit(0.0)).alias("mean_volume_on"),
        F.coalesce("__max_on", F.lit(0.0)).alias("max_volume_on"),
        F.coalesce("__total", F.lit(0.0)).alias("total_volume"))


def crop_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Class crop coefficient and base root depth for each crop record."""
    crops = read_table(spark, base, "crop_plantings")
    out = labels.crop_lookup(crops, labels.crop_classes(spark))
    return out.select("site_id", "date", "categorie", "class_kc", "class_root_depth_cm", "known")


# ---------------------------------------------------------------- quality and summaries

def training_set_validation(spark: SparkSession, base: str) -> DataFrame:
    """One row per range and label check plus the overall gate."""
    return quality.validate_dataset(_labelled(spark, base))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls, distinct values, min, max, mean, sample std and date span per measure."""
    prof = quality.column_profile(_labelled(spark, base), PROFILE_COLUMNS)
    return prof.select("column_name", "row_count", "null_count", "distinct_count", "min_value",
                       "max_value", "mean_value", "stddev_value", "first_date", "last_date")


def column_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per-site profile of each measure with HyperLogLog distinct counts."""
    prof = quality.column_profile(_labelled(spark, base), PROFILE_COLUMNS, by=("site_id",),
                                  approx_distinct=True, rsd=0.01)
    return prof.select("site_id", "column_name", "row_count", "null_count", "approx_distinct",
                       "min_value", "max_value", "mean_value", "stddev_value")


def category_shares(spark: SparkSession, base: str) -> DataFrame:
    """Rows and share of all rows for classes 1-3, empty classes included."""
    return quality.category_shares(_labelled(spark, base))


def category_by_status(spark: SparkSession, base: str) -> DataFrame:
    """OFF and ON counts per class, flagging a class that lacks either."""
    return quality.category_by_status(_labelled(spark, base))


def volume_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Mean irrigation volume of OFF and of ON rows."""
    return quality.volume_by_status(_labelled(spark, base))


def decision_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per site: decisions, ON/OFF counts and shares, mean and max ON volume."""
    df = _labelled(spark, base).filter(F.col("pump_status").isin(0, 1))
    return quality.decision_summary(df)


# ---------------------------------------------------------------- ordering and sampling

def chronological_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first five rows of each site in date order, numbered.

    ``row_number() <= 5`` lets Spark cut each site to its first rows inside
    every task before the shuffle, so a large site never moves whole.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("site_id").orderBy("date")
    df = _labelled(spark, base).select("site_id", "date")
    return df.withColumn("row_no", F.row_number().over(w)).filter(F.col("row_no") <= 5)


def random_row_sample(spark: SparkSession, base: str) -> DataFrame:
    """Five seeded rows drawn without replacement."""
    return sampling.sample_rows(_labelled(spark, base), n=5, seed=42).select(*TRAINING_COLUMNS)


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Exact 80/20 split of labelled rows, stratified on pump status."""
    out = sampling.stratified_split(_labelled(spark, base), test_size=0.2, seed=42)
    return out.select("site_id", "date", "pump_status", "split")


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """OFF and ON counts and shares overall and in each part of the split.

    The split's quotas fix the counts, so no row is ranked. Only with fewer than two rows of a class do they depend
    on the draw, and the split itself is counted.
    """
    labelled = _labelled(spark, base)
    quotas = sampling.split_quotas(labelled)
    if quotas.first()["flat"]:
        split = sampling.stratified_split(labelled, test_size=0.2, seed=42)
        quotas = split.agg(*[F.count_if((F.col("pump_status") == s) & cond).alias(f"{name}{s}") for s in (0, 1)
                             for name, cond in (("n", F.lit(True)), ("test", F.col("split") == "test"))])
    counts = quotas.select(*[value.alias(f"__{name}_{s}") for s in (0, 1) for name, value in (
        ("all", F.col(f"n{s}")), ("test", F.col(f"test{s}")), ("train", F.col(f"n{s}") - F.col(f"test{s}")))])
    rows = []
    for name in ("all", "train", "test"):
        total = F.col(f"__{name}_0") + F.col(f"__{name}_1")
        for s in (0, 1):
            rows.append(F.struct(F.lit(name).alias("split"), F.lit(s).alias("pump_status"),
                                 F.col(f"__{name}_{s}").alias("row_count"),
                                 F.coalesce(F.try_divide(F.col(f"__{name}_{s}").cast("double"), total),
                                            F.lit(0.0)).alias("share")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fit_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population deviation of the five model features."""
    return fit_scaler_op(_labelled(spark, base), FEATURES)


def site_water_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per site and week: crop water demand (ETo times the class Kc) against labelled irrigation.

    A day delivered more than once counts once, with the mean of its demands and
    of its volumes. Only days where both are known are compared: ``days`` counts
    them, ``demand_mm`` and ``applied_mm`` sum them, and ``balance_mm`` is applied
    minus demand, negative when the site was under-watered.
    """
    rows = _labelled(spark, base).withColumn("demand", F.col("ETo") * labels.class_kc("categorie"))
    days = series.reduce_days(rows, ["demand", "irrigation_volume"]).dropna(subset=["demand", "irrigation_volume"])
    out = days.groupBy("site_id", F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("demand").alias("demand_mm"),
        F.sum("irrigation_volume").alias("applied_mm"))
    return out.withColumn("balance_mm", F.col("applied_mm") - F.col("demand_mm"))


def eto_method_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Per station site and month: supplied ETo against Hargreaves ETo in mm (0.408 conversion).

    Over days where both are known: the day count, both means, the mean gap
    (supplied minus Hargreaves) and ``fitted_factor``, the radiation factor that
    would make the Hargreaves sum equal the supplied sum (0.408 in FAO-56),
    null when the Hargreaves sum is 0.
    """
    st = _station(spark, base)
    ra = extraterrestrial_radiation("lat", "date")
    raw = hargreaves_eto("tmin", "tmax", "tmean", ra)
    days = st.select("site_id", F.trunc("date", "month").alias("month"), F.col("ETo").alias("supplied"),
                     raw.alias("raw")).filter(F.col("supplied").isNotNull() & F.col("raw").isNotNull())
    out = days.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("days"), F.avg("supplied").alias("mean_eto"),
        F.avg(F.col("raw") * RADIATION_TO_MM).alias("mean_eto_mm"),
        F.sum("supplied").alias("__s"), F.sum("raw").alias("__r"))
    return out.select("site_id", "month", "days", "mean_eto", "mean_eto_mm",
                      (F.col("mean_eto") - F.col("mean_eto_mm")).alias("mean_gap"),
                      F.try_divide(F.col("__s"), F.when(F.col("__r") != 0, F.col("__r"))).alias("fitted_factor"))


def site_crop_season_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per site and crop growth stage: labelled days, mean ETo, mean volume and ON share.

    A labelled day counts under every growth stage recorded for its site that
    day, to tune volumes by stage. Days delivered more than once count once,
    with the mean of their values; so do repeated records of one stage.
    """
    stages = read_table(spark, base, "crop_plantings").select("site_id", "date", "growth_stage").distinct()
    on = F.when(F.col("pump_status").isin(0, 1), F.col("pump_status").cast("double"))
    days = series.reduce_days(_labelled(spark, base).withColumn("on", on), ["ETo", "irrigation_volume", "on"])
    return days.join(stages, on=["site_id", "date"], how="inner").groupBy("site_id", "growth_stage").agg(
        F.count(F.lit(1)).alias("days"), F.avg("ETo").alias("mean_eto"),
        F.avg("irrigation_volume").alias("mean_volume"), F.avg("on").alias("on_share"))
