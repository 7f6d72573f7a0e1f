"""Device telemetry rules: probe calibration, app codes, echo distances, motor interlock, as-of context.

Per-device ordered work goes through :mod:`agrospark.operators.ordered`,
sliced by hour of event time, so a controller that sends a large share of all
messages is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrospark.functions.expr import col, trimmed_upper
from agrospark.operators.ordered import carry_last
from agrospark.schema import PROBE_LOST
from agrospark.session import materialize

# ADC full scale of the moisture probe and speed of sound in cm per microsecond.
ADC_MAX = 4095.0
SOUND_CM_PER_US = 0.0343
# Valid ultrasonic range in cm and the level above which the fill motor may run.
ECHO_MIN_CM, ECHO_MAX_CM = 2.0, 400.0
TANK_THRESHOLD_CM = 7.5
LATE_AFTER = "INTERVAL 1 HOUR"
SETTING_CHANNELS = {"V3": "crop_code", "V4": "surface_m2", "V7": "manual_switch"}


def hour_chunk(ts="ts") -> Column:
    """Hours since the epoch: the slice key for per-device ordered work."""
    return F.floor(F.unix_seconds(col(ts)) / 3600).cast("long")


def is_late(ts="ts", received="received_at", after: str = LATE_AFTER) -> Column:
    """A message landed more than ``after`` past its device time."""
    return col(received) > col(ts) + F.expr(after)


def calibrate_readings(df: DataFrame) -> DataFrame:
    """Moisture percent from the raw probe value (dry is high) and the lost-probe flag."""
    adc = F.col("adc").cast("double")
    lost = F.coalesce(F.col("soil_temp") == PROBE_LOST, F.lit(False))
    return df.withColumns({
        "moisture_pct": F.lit(100.0) - adc / F.lit(ADC_MAX) * F.lit(100.0),
        "probe_fault": lost,
        "soil_temp": F.when(lost, F.lit(None).cast("double")).otherwise(F.col("soil_temp")),
    })


def crop_class(code) -> Column:
    """App crop code 0-2 gives class 1, 3-5 class 2, 6-8 class 3; anything else 0."""
    c = col(code)
    return (F.when(c.between(0, 2), F.lit(1)).when(c.between(3, 5), F.lit(2))
            .when(c.between(6, 8), F.lit(3)).otherwise(F.lit(0)))


def echo_distance(df: DataFrame) -> DataFrame:
    """distance_cm = echo_us * 0.0343 / 2 and a status: timeout, out_of_range or ok."""
    dist = F.col("echo_us").cast("double") * F.lit(SOUND_CM_PER_US) / F.lit(2.0)
    timeout = F.col("echo_us") == 0
    status = (F.when(timeout, F.lit("timeout"))
              .when((dist < ECHO_MIN_CM) | (dist > ECHO_MAX_CM), F.lit("out_of_range"))
              .otherwise(F.lit("ok")))
    return df.withColumns({"distance_cm": F.when(~timeout, dist), "status": status})


def settings_updates(updates: DataFrame) -> DataFrame:
    """App updates with a value on a known channel: device_id, ts, seq, setting, value.

    The crop code is turned into its water-demand class.
    """
    ch = trimmed_upper("channel")
    known = updates.withColumn("__ch", ch).filter(
        F.col("__ch").isin(*SETTING_CHANNELS) & F.col("value").isNotNull())
    return known.select(
        "device_id", "ts", "seq",
        F.when(F.col("__ch") == "V3", crop_class("value")).alias("categorie"),
        F.when(F.col("__ch") == "V4", F.col("value")).alias("surface_m2"),
        F.when(F.col("__ch") == "V7", F.col("value")).alias("manual_switch"))


def commanded() -> Column:
    """Whether a tank reading carries a high command for either motor."""
    return F.coalesce((F.col("cmd1") == 1) | (F.col("cmd2") == 1), F.lit(False))


def level_decision(threshold: float = TANK_THRESHOLD_CM) -> Column:
    """State that the level gives motor 1, from the columns of :func:`echo_distance`: on for a valid distance above ``threshold``."""
    return F.when((F.col("status") == "ok") & (F.col("distance_cm") > threshold), F.lit(1)).otherwise(F.lit(0))


def motor_states(readings: DataFrame, threshold: float = TANK_THRESHOLD_CM) -> DataFrame:
    """Expected motor states after each tank reading, in (ts, seq) order per device.

    A high command runs motor 2 and leaves motor 1 as it was; otherwise motor 2
    stops and motor 1 runs only for a valid distance above ``threshold``.
    Motor 1's state is therefore the decision of the last reading without a
    command, carried forward; both motors start off.
    """
    d = echo_distance(readings)
    command = commanded()
    marked = d.withColumns({"motor2": F.when(command, F.lit(1)).otherwise(F.lit(0)),
                            "__m1": F.when(command, F.lit(None).cast("int")).otherwise(level_decision(threshold))})
    carried = carry_last(marked, ["device_id"], ["ts", "seq"], ["__m1"], hour_chunk("ts"))
    return carried.withColumn("motor1", F.coalesce(F.col("__m1"), F.lit(0))).drop("__m1")


def context_asof(readings: DataFrame, settings: DataFrame, weather: DataFrame) -> DataFrame:
    """Each reading with the device's latest settings and weather at or before its time.

    Readings, setting updates and weather rows are merged per device in event
    time order (updates before readings on equal time, then by seq) and the
    latest non-null value of each setting and of the weather is carried
    forward. Settings default to 0; weather stays null when there is none.
    """
    r = readings.select("device_id", "ts", "seq", F.lit(1).alias("__kind"),
                        F.struct(*[F.col(c) for c in readings.columns]).alias("__row"))
    s = settings.select("device_id", "ts", "seq", F.lit(0).alias("__kind"),
                        "categorie", "surface_m2", "manual_switch")
    w = weather.select("device_id", "ts", F.lit(None).cast("long").alias("seq"), F.lit(0).alias("__kind"),
                       F.struct(F.col("temp").alias("t"), F.col("humidity").alias("h"),
                                F.col("description").alias("d")).alias("__w"))
    # The merged events feed the running window and the slice summary; build them once.
    events = materialize(r.unionByName(s, allowMissingColumns=True).unionByName(w, allowMissingColumns=True))
    carried = carry_last(events, ["device_id"], ["ts", "__kind", "seq"],
                         ["categorie", "surface_m2", "manual_switch", "__w"], hour_chunk("ts"))
    out = carried.filter(F.col("__kind") == 1)
    return out.select(
        "__row.*",
        F.coalesce("categorie", F.lit(0)).alias("categorie"),
        F.coalesce("surface_m2", F.lit(0)).alias("surface_m2"),
        F.coalesce("manual_switch", F.lit(0)).alias("manual_switch"),
        F.col("__w.t").alias("weather_temp"), F.col("__w.h").alias("weather_humidity"),
        F.col("__w.d").alias("weather_description"))
