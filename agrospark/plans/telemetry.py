"""Batch jobs over controller telemetry: calibration, codes, distances, weather, context, interlock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrospark.functions.expr import utc_date
from agrospark.operators import telemetry
from agrospark.operators.ordered import previous_value
from agrospark.session import materialize, run_dir
from agrospark.sources.payloads import parse_current_weather, response_status
from agrospark.sources.tables import read_table


def _distinct(spark: SparkSession, base: str, table: str, keys=("device_id", "seq")) -> DataFrame:
    return read_table(spark, base, table).dropDuplicates(list(keys))


def sensor_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Moisture percent and lost-probe flag per distinct reading (late rows included)."""
    out = telemetry.calibrate_readings(_distinct(spark, base, "sensor_readings"))
    return out.select("device_id", "seq", "ts", "moisture_pct", "soil_temp", "probe_fault")


def crop_code_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Water-demand class of each crop code set in the app."""
    ups = _distinct(spark, base, "app_updates")
    v3 = ups.filter(F.upper(F.trim("channel")) == "V3")
    return v3.select("device_id", "seq", "ts", F.col("value").alias("crop_code"),
                     telemetry.crop_class("value").alias("categorie"))


def echo_distance_status(spark: SparkSession, base: str) -> DataFrame:
    """Distance and validity of each distinct tank echo reading."""
    out = telemetry.echo_distance(_distinct(spark, base, "tank_readings"))
    return out.select("device_id", "seq", "ts", "distance_cm", "status")


def current_weather(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return parse_current_weather(read_table(spark, base, "weather_responses"))


def response_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct current-weather response with its outcome: used, connection, http or json."""
    return response_status(read_table(spark, base, "weather_responses")).drop("weather_body")


def current_weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Temperature, humidity and sky of usable current-weather responses.

    Skipped responses are counted by reason into a small table beside the run.
    """
    weather, skipped = current_weather(spark, base)
    skipped.write.mode("errorifexists").parquet(f"{run_dir(spark, 'current_weather')}/skipped")
    return weather.drop("lat")


def device_context(spark: SparkSession, base: str, readings: DataFrame | None = None) -> DataFrame:
    if readings is None:
        readings = _distinct(spark, base, "sensor_readings").select("device_id", "seq", "ts")
    settings = telemetry.settings_updates(_distinct(spark, base, "app_updates"))
    weather, _ = current_weather(spark, base)
    return telemetry.context_asof(readings, settings, weather)


def device_context_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct reading with the crop class, surface, switch and weather in force at its time."""
    return device_context(spark, base).select(
        "device_id", "seq", "ts", "categorie", "surface_m2", "manual_switch",
        "weather_temp", "weather_humidity", "weather_description")


def tank_interlock_replay(spark: SparkSession, base: str) -> DataFrame:
    """Expected motor states after each logged tank reading."""
    out = telemetry.motor_states(_distinct(spark, base, "tank_readings"))
    return out.select("device_id", "seq", "ts", "motor1", "motor2")


def tank_motor_hours(spark: SparkSession, base: str) -> DataFrame:
    """Per tank controller and UTC day: seconds observed, seconds each motor ran, and how often it started.

    A motor state holds until the device's next reading, and time across midnight is split between the days.
    """
    states = telemetry.motor_states(_distinct(spark, base, "tank_readings")).select(
        "device_id", "seq", "ts", F.struct("ts", "motor1", "motor2").alias("state"))
    pairs = previous_value(materialize(states), ["device_id"], ["ts", "seq"], "state", telemetry.hour_chunk("ts"), "was")
    begin, last_day = F.coalesce("was.ts", "ts"), utc_date("ts")
    days = pairs.select("device_id", "was", "state", F.explode(F.sequence(utc_date(begin), last_day)).alias("day"))
    midnight = F.unix_micros(F.col("day").cast("timestamp"))
    from_us = F.greatest(F.unix_micros(F.coalesce("was.ts", "state.ts")), midnight)
    to_us = F.least(F.unix_micros("state.ts"), midnight + F.lit(86_400_000_000))
    parts = days.withColumns({"us": to_us - from_us, "ends": F.col("day") == utc_date("state.ts")})

    def seconds(used) -> Column:
        return F.coalesce(F.sum(F.when(used, F.col("us"))), F.lit(0)) / F.lit(1e6)

    def starts(motor: str) -> Column:
        return F.count_if(F.col("ends") & (F.col(f"state.{motor}") == 1) & (F.coalesce(f"was.{motor}", F.lit(0)) == 0))
    return parts.groupBy("device_id", "day").agg(
        seconds(F.lit(True)).alias("observed_s"), seconds(F.col("was.motor1") == 1).alias("motor1_s"),
        seconds(F.col("was.motor2") == 1).alias("motor2_s"), starts("motor1").alias("motor1_starts"),
        starts("motor2").alias("motor2_starts"))


def controller_silence(spark: SparkSession, base: str, min_hours: float = 2.0) -> DataFrame:
    """Gaps longer than ``min_hours`` between consecutive fresh readings of each controller.

    Readings are distinct (device_id, seq) rows that did not land late. Each
    gap runs from the previous reading's time to the reading that ended it;
    the previous reading is found per device in hour slices, so a controller
    sending a large share of all readings is still handled by many tasks.
    """
    fresh = _distinct(spark, base, "sensor_readings").filter(~telemetry.is_late()).select("device_id", "seq", "ts")
    with_prev = previous_value(fresh, ["device_id"], ["ts", "seq"], "ts", telemetry.hour_chunk("ts"), "gap_start")
    hours = (F.unix_micros("ts") - F.unix_micros("gap_start")) / F.lit(3.6e9)
    return with_prev.filter(hours > min_hours).select(
        "device_id", "gap_start", F.col("ts").alias("gap_end"), hours.alias("hours"))


def fleet_scoring_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per week: ON share and mean volume of controller decisions against the labelled table.

    Controller decisions are the version-1 model decisions for fresh readings
    with the settings in force at their time (readings with invalid input are
    left out); the labelled side is every labelled day with a status. Weeks
    present on either side get a row; ``on_share_gap`` is live minus labelled.
    """
    from agrospark.plans.models import bundle_version
    from agrospark.streaming.jobs import decide

    fresh = telemetry.calibrate_readings(
        _distinct(spark, base, "sensor_readings").filter(~telemetry.is_late()))
    clf, reg = bundle_version(spark, base, 1)
    decided = decide(device_context(spark, base, readings=fresh), clf, reg) \
        .filter(F.col("pump_status").isNotNull())
    live = decided.groupBy(F.date_trunc("week", utc_date("ts")).cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("live_decisions"),
        F.avg(F.col("pump_status").cast("double")).alias("live_on_share"),
        F.avg("irrigation_volume").alias("live_mean_mm"))
    labelled = read_table(spark, base, "labelled_days").filter(F.col("pump_status").isin(0, 1)) \
        .groupBy(F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
            F.count(F.lit(1)).alias("labelled_days"),
            F.avg(F.col("pump_status").cast("double")).alias("labelled_on_share"),
            F.avg("irrigation_volume").alias("labelled_mean_mm"))
    out = live.join(labelled, on="week_start", how="full")
    return out.select(
        "week_start", F.coalesce("live_decisions", F.lit(0)).alias("live_decisions"), "live_on_share",
        "live_mean_mm", F.coalesce("labelled_days", F.lit(0)).alias("labelled_days"), "labelled_on_share",
        "labelled_mean_mm", (F.col("live_on_share") - F.col("labelled_on_share")).alias("on_share_gap"))
