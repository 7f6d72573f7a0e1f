"""Irrigation advice from the stored models: site and controller plans, crop choice, savings and event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrospark.functions.agromet import extraterrestrial_radiation, hargreaves_eto, vapour_pressure_deficit
from agrospark.functions.expr import utc_date
from agrospark.operators import clean, series, telemetry
from agrospark.operators.ordered import carry_last, previous_value
from agrospark.operators.scoring import predict_irrigation
from agrospark.plans import ingest
from agrospark.plans.models import bundle_version
from agrospark.plans.streams import daily_water_usage, run_device_decisions
from agrospark.plans.telemetry import current_weather, sensor_calibration
from agrospark.schema import CROP_CLASSES, FEATURES, INPUT_RANGES, SATELLITE_PARAMETERS
from agrospark.session import materialize, run_dir
from agrospark.sources.payloads import parse_daily_payloads
from agrospark.sources.tables import read_table
from agrospark.streaming.common import BATCH
from agrospark.streaming.jobs import read_decision_log

MODEL_MEASURES = ["ETo", "VPD", "soil_moisture", "soil_temp"]
# Class assumed for a site without any crop record: the middle water demand.
DEFAULT_CLASS = 2


def _advised_days(spark: SparkSession, base: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean advised volume per site-day (and further ``keys``), so that repeated days count once."""
    scored = predict_irrigation(rows, *bundle_version(spark, base))
    return scored.groupBy("site_id", "date", *keys).agg(F.avg("irrigation_volume_pred").alias("volume"))


def crop_choice_water_need(spark: SparkSession, base: str) -> DataFrame:
    """Water each site would need under each crop water-demand class, to help choose what to plant.

    Every labelled day is scored with each class in place of its own. One row per
    site and class: days, days with water, and their total and largest volume in mm.
    """
    classes = F.explode(F.array(*[F.lit(c) for c, _, _ in CROP_CLASSES])).alias("categorie")
    rows = read_table(spark, base, "labelled_days").select("site_id", "date", *MODEL_MEASURES, classes)
    return _advised_days(spark, base, rows, ["categorie"]).groupBy("site_id", "categorie").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("volume") > 0).alias("water_days"),
        F.sum("volume").alias("total_volume"), F.max("volume").alias("max_volume"))


def water_savings_report(spark: SparkSession, base: str) -> DataFrame:
    """Water applied according to the irrigation log against the models' advice, per site and month.

    A log row tells of one irrigation, ``days_since_irrigation`` before its date;
    rows telling of the same site and day are one irrigation, and the volume
    logged last counts. ``saved_mm`` is negative when the advice is to water more.
    Months without an irrigation or without an advised day are left out.
    """
    log = read_table(spark, base, "irrigation_log").withColumnRenamed("last_irrigation_volume_mm", "volume") \
        .filter((F.col("days_since_irrigation") >= 0) & (F.col("volume") >= 0))
    applied = log.groupBy("site_id", F.date_sub("date", F.col("days_since_irrigation")).alias("day")).agg(
        F.max(F.struct("date", "volume"))["volume"].alias("volume"))
    applied = applied.groupBy("site_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("irrigations"), F.sum("volume").alias("applied_mm"))
    advised = _advised_days(spark, base, read_table(spark, base, "labelled_days"), []) \
        .groupBy("site_id", F.trunc("date", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("advised_days"), F.sum("volume").alias("advised_mm"))
    return applied.join(advised, on=["site_id", "month"]).withColumn(
        "saved_mm", F.col("applied_mm") - F.col("advised_mm"))


def classes_in_force(days: DataFrame, crops: DataFrame) -> DataFrame:
    """Add ``categorie``: the class of the site's latest crop record on or before the day.

    Only records of a known class count; the largest class wins where several
    share a date, and a site without an earlier record gets the middle class.
    """
    known = crops.filter(F.col("categorie").isin([c for c, _, _ in CROP_CLASSES])) \
        .groupBy("site_id", "date").agg(F.max("categorie").alias("categorie"))
    events = days.withColumn("__kind", F.lit(1)).unionByName(known.withColumn("__kind", F.lit(0)), allowMissingColumns=True)
    carried = carry_last(materialize(events), ["site_id"], ["date", "__kind"], ["categorie"], series.month_chunk())
    return carried.filter(F.col("__kind") == 1).drop("__kind").withColumn(
        "categorie", F.coalesce("categorie", F.lit(DEFAULT_CLASS)))


def site_irrigation_advice(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whether and how much to irrigate, per site and day, straight from the raw sources.

    Satellite, soil and station days are fused by priority with moisture in
    percent; rows of one site and day are averaged and clipped to the models'
    input ranges. A missing input follows the models' missing branches. The
    table is written to ``out`` (a new run folder by default).
    """
    fused = ingest.fused_sources(spark, base, satellite_percent=True)
    days = clean.clip_ranges(series.reduce_days(fused, MODEL_MEASURES), {c: INPUT_RANGES[c] for c in MODEL_MEASURES})
    inputs = classes_in_force(days, read_table(spark, base, "crop_plantings"))
    scored = predict_irrigation(inputs, *bundle_version(spark, base)).select(
        "site_id", "date", *FEATURES, F.col("pump_status_pred").alias("pump_status"), "confidence",
        F.col("irrigation_volume_pred").alias("irrigation_volume"))
    path = out or f"{run_dir(spark, 'site_advice')}/advice"
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def controller_day_plan(spark: SparkSession, base: str) -> DataFrame:
    """A daily plan per field controller from that day's own weather, soil readings and crop.

    Covers each UTC day with both readings and usable weather responses. Without
    one of the five model inputs, or without a crop set in the app, there is no
    decision (nulls).
    """
    weather = current_weather(spark, base)[0].groupBy("device_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"), F.avg("temp").alias("tmean"), F.min("temp").alias("tmin"),
        F.max("temp").alias("tmax"), F.avg("humidity").alias("humidite"), F.max_by("lat", "ts").alias("lat"))
    soil = sensor_calibration(spark, base).groupBy("device_id", utc_date("ts").alias("day")).agg(
        F.avg("moisture_pct").alias("soil_moisture"), F.avg("soil_temp").alias("soil_temp"))
    ra = extraterrestrial_radiation("lat", "day")
    days = weather.join(soil, on=["device_id", "day"]).withColumns({
        "ETo": hargreaves_eto("tmin", "tmax", "tmean", ra), "VPD": vapour_pressure_deficit("tmean", "humidite")})
    days = clean.clip_ranges(days, {c: INPUT_RANGES[c] for c in MODEL_MEASURES}) \
        .select("device_id", "day", "responses", *MODEL_MEASURES)

    # The settings in force at the end of each day: the last ones of the day, else those carried from before.
    names = ["categorie", "surface_m2"]
    updates = read_table(spark, base, "app_updates").dropDuplicates(["device_id", "seq"])
    changed = telemetry.settings_updates(updates).groupBy("device_id", utc_date("ts").alias("day")).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("ts", "seq"))).alias(c) for c in names])
    events = days.withColumn("__kind", F.lit(1)).unionByName(changed.withColumn("__kind", F.lit(0)), allowMissingColumns=True)
    carried = carry_last(materialize(events), ["device_id"], ["day", "__kind"], names, series.month_chunk("day"))
    inputs = carried.filter(F.col("__kind") == 1).withColumns({c: F.coalesce(c, F.lit(0)) for c in names})

    complete = F.col("categorie") != 0
    for c in MODEL_MEASURES:
        complete = complete & F.col(c).isNotNull()
    scored = predict_irrigation(inputs, *bundle_version(spark, base)).select("*", F.when(
        complete, F.struct("pump_status_pred", "confidence", "irrigation_volume_pred")).alias("made"))
    return scored.select(
        "device_id", "day", "responses", *FEATURES, F.col("made.pump_status_pred").alias("pump_status"),
        F.col("made.confidence").alias("confidence"), F.col("made.irrigation_volume_pred").alias("irrigation_volume"),
        "surface_m2", (F.col("made.irrigation_volume_pred") * F.col("surface_m2")).alias("litres"))


def compare_litres(fixed: DataFrame, own: DataFrame) -> DataFrame:
    """Per controller, litres of two tables (device_id, day, litres) over the days on which both have a value."""
    both = (fixed.select("device_id", "day", F.col("litres").alias("fixed")).dropna(subset=["fixed"])
            .join(own.select("device_id", "day", F.col("litres").alias("own")).dropna(subset=["own"]), ["device_id", "day"]))
    return both.groupBy("device_id").agg(
        F.count("*").alias("days"), F.sum("fixed").alias("fixed_litres"), F.sum("own").alias("own_litres"),
        (F.sum("fixed") - F.sum("own")).alias("excess_litres"),
        F.count_if((F.col("fixed") > 0) & (F.col("own") == 0)).alias("wasted_days"),
        F.count_if((F.col("fixed") == 0) & (F.col("own") > 0)).alias("missed_days"))


def fixed_weather_cost(spark: SparkSession, base: str) -> DataFrame:
    """Water each controller wastes or withholds because it decides with constant weather instead of the day's own."""
    # Stored first: trees, null checks and sums in one generated method would outgrow what Java compiles.
    plan = materialize(controller_day_plan(spark, base).select("device_id", "day", "litres"))
    return compare_litres(daily_water_usage(spark, base), plan)


def watering_spells(decisions: DataFrame) -> DataFrame:
    """Readings of a controller and day that follow one another and all water, or all do not, as one row each.

    ``decisions`` may be the log of decisions: where it has several for a reading, the last batch counts. One sort serves
    all steps, and whatever joins days afterwards has a few rows per day to read instead of every reading.
    """
    model, manual = (clean.flag(F.col(c) == 1) for c in ("pump_status", "manual_switch"))
    rows = decisions.select("device_id", utc_date("ts").alias("day"), "ts", "seq", model.alias("model"), manual.alias("manual"),
                            *[c for c in decisions.columns if c == BATCH])
    day = Window.partitionBy("device_id", "day")
    if BATCH in rows.columns:
        later = F.lead("seq").over(day.orderBy("ts", "seq", BATCH))
        # A reading has one time, so its decisions lie side by side.
        rows = rows.withColumn("later", later).filter(~clean.flag(F.col("later") == F.col("seq")))
    in_order, waters = day.orderBy("ts", "seq"), F.col("model") | F.col("manual")
    rows = rows.withColumn("waters", waters).withColumn("turns", ~clean.flag(F.lag("waters").over(in_order) == F.col("waters")))
    rows = rows.withColumn("spell", F.sum(F.col("turns").cast("int")).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def of_first(column: str):
        return F.max(F.when(F.col("turns"), F.col(column))).alias(column)

    return rows.groupBy("device_id", "day", "spell").agg(
        *[of_first(c) for c in ("ts", "seq", "waters")], of_first("model").alias("by_model"), of_first("manual").alias("by_manual"),
        F.count(F.lit(1)).alias("readings"), F.count_if("model").alias("model_readings"),
        F.count_if("manual").alias("manual_readings")).drop("spell")


def watering_events(decisions: DataFrame) -> DataFrame:
    """Unbroken runs of watering readings per controller, in order of time and message number.

    A reading waters when the model or the manual switch asks for it. Readings are first
    reduced to spells within a day. A run's first spell is carried forward to its last one and to
    the spell that ends it, so a long run or a busy controller is still spread over many tasks.
    """
    keys, order, day = ["device_id"], ["ts", "seq"], F.col("day")
    rows = previous_value(materialize(watering_spells(decisions)), keys, order, "waters", day, "before")
    before = clean.flag(F.col("before"))
    by = F.when(F.col("by_model") & F.col("by_manual"), "both").when(F.col("by_model"), "model").otherwise("manual")
    first = F.when(F.col("waters") & ~before, F.struct("seq", "ts", by.alias("by")))
    # A spell that neither waters nor ends a run belongs to no event.
    rows = materialize(rows.withColumns({"first": first, "ends": ~F.col("waters") & before})
                       .filter(F.col("waters") | F.col("ends")))
    counts = ["readings", "model_readings", "manual_readings"]
    return carry_last(rows, keys, order, ["first"], day).groupBy("device_id", "first").agg(
        F.min(F.when(F.col("ends"), F.col("ts"))).alias("ended_at"),
        *[F.sum(F.when(F.col("waters"), F.col(c))).alias(c) for c in counts]).select(
            "device_id", F.col("first.seq").alias("start_seq"), F.col("first.ts").alias("started_at"), "ended_at",
            *counts, F.col("first.by").alias("started_by"))


def irrigation_event_log(spark: SparkSession, base: str) -> DataFrame:
    """Irrigation history for the app: each spell of watering per controller, and what asked for it."""
    return watering_events(run_device_decisions(spark, base, read=read_decision_log))


def satellite_refetch_plan(spark: SparkSession, base: str) -> DataFrame:
    """Date ranges per site to request again from the weather service.

    A day between a site's first and last requested date is incomplete when no
    usable response holds a value for one of the parameters. One row per unbroken
    run of such days, with the parameters missing on any of them. A site has at
    most one row per calendar day when the runs are formed.
    """
    payloads = read_table(spark, base, "weather_payloads")
    values, _ = parse_daily_payloads(payloads, persist=materialize)
    held = values.filter(F.col("value").isNotNull()).groupBy("site_id", "date").agg(
        F.collect_set("column").alias("held"))
    spans = payloads.groupBy("site_id").agg(F.min("start_date").alias("first"), F.max("end_date").alias("last")) \
        .filter(F.col("first") <= F.col("last"))
    days = spans.select("site_id", F.explode(F.sequence("first", "last")).alias("date"))
    lacks = {name: ~clean.flag(F.array_contains("held", column)) for name, column in SATELLITE_PARAMETERS.items()}
    gaps = days.join(held, on=["site_id", "date"], how="left").select("site_id", "date", *[
        lack.alias(name) for name, lack in lacks.items()]).filter(F.greatest(*lacks))
    # Consecutive days keep the same distance to their position.
    numbered = series.position(gaps, ["site_id"], ["date"], series.month_chunk(), name="n")
    runs = numbered.groupBy("site_id", F.date_sub("date", F.col("n").cast("int")).alias("run")).agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"),
        F.array_compact(F.array(*[F.when(F.max(name), F.lit(name)) for name in lacks])).alias("missing"))
    return runs.drop("run")
