"""Streaming jobs over landed telemetry and weather payloads.

Each ``start_*`` function wires a source stream to its sink folder and
checkpoint and returns the running query; each ``read_*`` function reads the
resulting table. The same column expressions as the batch operators are used,
so a stream and its batch counterpart agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from agrospark.operators import telemetry
from agrospark.operators.scoring import Ensemble, predict_irrigation
from agrospark.schema import DEVICE_DEFAULT_ETO, DEVICE_DEFAULT_VPD
from agrospark.sources.payloads import is_json, json_number, parse_daily_payloads, parsed_weather
from agrospark.streaming import state
from agrospark.streaming.common import (BATCH, append_and_compact, append_batch, compact_log, read_log,
                                         read_newest)

# So many micro-batches of an output log are folded into one run, and so many runs into a longer one.
COMPACT_EVERY = 50
# Bytes of a generated method up to which Java compiles it; longer ones are interpreted, many times slower.
METHOD_LIMIT, COMPILED_BYTES = "spark.sql.codegen.hugeMethodLimit", "8000"

READING_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("moisture_pct", T.DoubleType()),
    T.StructField("soil_temp", T.DoubleType()), T.StructField("probe_fault", T.BooleanType())])
LATE_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType())])


def _start(writer, checkpoint: str) -> StreamingQuery:
    """Start a query that drains the available input."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _start_keyed(rows: DataFrame, out: str, schema: T.StructType, keys: list[str]) -> StreamingQuery:
    """Append the rows that keyed state gives per batch to the log ``out``. State lives in RocksDB, off the JVM heap.

    Java only interprets methods as long as those that hold all trees of a model, so Spark is told to split them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_and_compact(batch, out, batch_id, schema, keys, compact_every=COMPACT_EVERY)

    # A query keeps the settings it was started with.
    conf, own = rows.sparkSession.conf, {state.STATE_PROVIDER: state.ROCKSDB, METHOD_LIMIT: COMPILED_BYTES}
    before = {name: conf.get(name) for name in own}
    for name, value in own.items():
        conf.set(name, value)
    try:
        return _start(rows.select(*schema.fieldNames()).writeStream.outputMode("update").foreachBatch(write), f"{out}/_checkpoint")
    finally:
        for name, value in before.items():
            conf.set(name, value)


# ---------------------------------------------------------------- readings ingest

def start_readings_ingest(readings: DataFrame, out: str) -> StreamingQuery:
    """Set late rows aside, calibrate, and append to ``out/readings``.

    Whether a reading is late depends on its own two times alone, and repeats fall together when the
    table is read, so files may land in any order.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        late = telemetry.is_late()
        append_and_compact(batch.filter(late).select(*LATE_SCHEMA.fieldNames()), f"{out}/late", batch_id,
                           LATE_SCHEMA, ["device_id", "seq"], compact_every=COMPACT_EVERY)
        good = telemetry.calibrate_readings(batch.filter(~late))
        append_and_compact(good.select(*READING_SCHEMA.fieldNames()), f"{out}/readings", batch_id,
                           READING_SCHEMA, ["device_id", "seq"], compact_every=COMPACT_EVERY)

    return _start(readings.writeStream.foreachBatch(write), f"{out}/_checkpoint")


def read_readings(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, f"{out}/readings", READING_SCHEMA, ["device_id", "seq"])


def read_late(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, f"{out}/late", LATE_SCHEMA, ["device_id", "seq"])


# ---------------------------------------------------------------- settings upsert

SETTING_LOG_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("setting", T.StringType()),
    T.StructField("value", T.IntegerType()), T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType())])


def start_settings_upsert(updates: DataFrame, out: str) -> StreamingQuery:
    """Upsert app settings per device: per setting, the update with the largest (ts, seq) wins.

    Every batch appends its own winners; the settings table keeps, per device
    and setting, the winner by (ts, seq) across all batches, so an older update
    arriving late never overwrites a newer one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        s = telemetry.settings_updates(batch)
        long = s.select("device_id", "ts", "seq", F.explode(F.array(
            F.struct(F.lit("categorie").alias("setting"), F.col("categorie").alias("value")),
            F.struct(F.lit("surface_m2").alias("setting"), F.col("surface_m2").alias("value")),
            F.struct(F.lit("manual_switch").alias("setting"), F.col("manual_switch").alias("value"))))
            .alias("__s")).select("device_id", "__s.setting", "__s.value", "ts", "seq") \
            .filter(F.col("value").isNotNull())
        winners = long.groupBy("device_id", "setting").agg(
            F.max_by(F.struct("value", "ts", "seq"), F.struct("ts", "seq")).alias("__w")) \
            .select("device_id", "setting", "__w.value", "__w.ts", "__w.seq")
        devices = batch.select("device_id").distinct().select(
            "device_id", F.lit(None).cast("string").alias("setting"), F.lit(None).cast("int").alias("value"),
            F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("long").alias("seq"))
        append_and_compact(winners.unionByName(devices), out, batch_id, SETTING_LOG_SCHEMA,
                           ["device_id", "setting"], order=["ts", "seq"], compact_every=COMPACT_EVERY)

    return _start(updates.writeStream.foreachBatch(write), f"{out}/_checkpoint")


def read_settings(spark: SparkSession, out: str) -> DataFrame:
    """One row per device: categorie, surface_m2, manual_switch (0 when never set), updated_at."""
    log = read_log(spark, out, SETTING_LOG_SCHEMA)
    current = log.filter(F.col("setting").isNotNull()).groupBy("device_id", "setting").agg(
        F.max_by(F.struct("value", "ts"), F.struct("ts", "seq")).alias("__w"))
    wide = current.groupBy("device_id").agg(
        *[F.max(F.when(F.col("setting") == s, F.col("__w.value"))).alias(s)
          for s in ("categorie", "surface_m2", "manual_switch")],
        F.max("__w.ts").alias("updated_at"))
    devices = log.select("device_id").distinct()
    out_df = devices.join(wide, on="device_id", how="left")
    return out_df.select("device_id", *[F.coalesce(F.col(s), F.lit(0)).alias(s)
                                        for s in ("categorie", "surface_m2", "manual_switch")],
                         "updated_at")


# ---------------------------------------------------------------- satellite upsert

VALUE_LOG_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("column", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("lat", T.DoubleType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetch_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("site_id", T.LongType()),
    T.StructField("reason", T.StringType())])


def start_satellite_upsert(payloads: DataFrame, out: str) -> StreamingQuery:
    """Upsert satellite values per site, day and parameter from the newest fetch.

    Every batch appends its parsed values (and quarantined payloads); the
    daily table takes, per site, day and parameter, the value of the newest
    fetch by (fetched_at, fetch_id), whatever batch brought it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        values, quarantine = parse_daily_payloads(batch)
        append_batch(values.select(*VALUE_LOG_SCHEMA.fieldNames()), f"{out}/values", batch_id)
        append_batch(quarantine, f"{out}/quarantine", batch_id)
        compact_log(batch.sparkSession, f"{out}/values", VALUE_LOG_SCHEMA, [], batch_id, COMPACT_EVERY, reduce=_satellite_survivors)

    return _start(payloads.writeStream.foreachBatch(write), f"{out}/_checkpoint")


def _satellite_survivors(log: DataFrame) -> DataFrame:
    """Rows of the value log that still decide the daily table.

    Per site, day and parameter: the newest fetch having a value (or, when none
    has one, the newest row, which keeps the day present). Per site: a row of
    its newest fetch, which carries the site's latitude.
    """
    newest = F.struct("fetched_at", "fetch_id")
    ranked = F.struct(F.col("value").isNotNull(), F.col("fetched_at"), F.col("fetch_id"))
    cols = [c for c in VALUE_LOG_SCHEMA.fieldNames() if c not in ("site_id", "date", "column")] + [BATCH]
    per_key = log.groupBy("site_id", "date", "column").agg(
        F.max_by(F.struct(*cols), ranked).alias("__v")).select("site_id", "date", "column", "__v.*")
    others = [c for c in VALUE_LOG_SCHEMA.fieldNames() if c != "site_id"] + [BATCH]
    per_site = log.groupBy("site_id").agg(
        F.max_by(F.struct(*others), newest).alias("__v")).select("site_id", "__v.*")
    return per_key.unionByName(per_site)


def read_satellite_values(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/values", VALUE_LOG_SCHEMA).drop(BATCH)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop(BATCH).dropDuplicates(["fetch_id"])


# ---------------------------------------------------------------- tank interlock

MOTOR_OUT = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("motor1", T.IntegerType()),
    T.StructField("motor2", T.IntegerType())])


def start_tank_interlock(tanks: DataFrame, out: str) -> StreamingQuery:
    """Expected motor states per tank reading, kept current with keyed state; late rows are dropped.

    States that are new or changed by a message out of order are appended. Motor 1 is null where it runs on from an
    earlier day; :func:`read_motor_states` fills it in.
    """
    fresh = telemetry.echo_distance(tanks.filter(~telemetry.is_late())).select(
        "device_id", state.day_of().alias("day"), F.unix_micros("ts").alias("ts"), "seq",
        F.when(telemetry.commanded(), -1).otherwise(telemetry.level_decision()).alias("own"))
    states = state.keep_state(fresh, ["device_id", "day"], state.MotorDay())
    return _start_keyed(states.withColumn("ts", F.timestamp_micros("ts_us")), out, MOTOR_OUT, ["device_id", "seq"])


def read_motor_states(spark: SparkSession, out: str) -> DataFrame:
    """States of both motors after each reading; both start off."""
    log = read_log(spark, out, MOTOR_OUT).withColumn("day", state.day_of())
    # A reading without a command decides motor 1, so the last one of a day also decides how the next day begins.
    ends = log.filter("motor2 = 0").groupBy("device_id", "day").agg(F.max_by("motor1", F.struct("ts", "seq")).alias("end"))
    days = log.select("device_id", "day").distinct().join(ends, ["device_id", "day"], "left")
    earlier = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("device_id", "day", F.last("end", ignorenulls=True).over(earlier).alias("start"))
    states = read_newest(spark, out, MOTOR_OUT, ["device_id", "seq"]).withColumn("day", state.day_of())
    return states.join(starts, ["device_id", "day"]).withColumn("motor1", F.coalesce("motor1", "start", F.lit(0))) \
        .select(*MOTOR_OUT.fieldNames())


# ---------------------------------------------------------------- device decisions

DECISION_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("pump_status", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("irrigation_volume", T.DoubleType()),
    T.StructField("manual_switch", T.IntegerType()), T.StructField("reason", T.StringType())])


def decide(context: DataFrame, classifier: Ensemble, regressor: Ensemble,
           eto: float = DEVICE_DEFAULT_ETO, vpd: float = DEVICE_DEFAULT_VPD) -> DataFrame:
    """Model decision for readings with context; invalid input gives a null decision and a reason."""
    reason = (F.when(F.col("probe_fault"), F.lit("probe_fault"))
              .when(F.col("moisture_pct").isNull(), F.lit("no_moisture"))
              .when(F.col("soil_temp").isNull(), F.lit("no_temperature"))
              .when(F.col("categorie") == 0, F.lit("no_category")))
    inputs = {"ETo": F.lit(eto), "VPD": F.lit(vpd), "soil_moisture": F.col("moisture_pct"),
              "soil_temp": F.col("soil_temp"), "categorie": F.col("categorie")}
    scored = predict_irrigation(context.withColumn("reason", reason), classifier, regressor, inputs)
    valid = F.col("reason").isNull()
    return scored.select(
        "device_id", "seq", "ts",
        F.when(valid, F.col("pump_status_pred")).alias("pump_status"),
        F.when(valid, F.col("confidence")).alias("confidence"),
        F.when(valid, F.col("irrigation_volume_pred")).alias("irrigation_volume"),
        "manual_switch", "reason")


def start_device_decisions(readings: DataFrame, updates: DataFrame, out: str,
                           classifier: Ensemble, regressor: Ensemble) -> StreamingQuery:
    """Score each fresh reading with its controller's settings in force at its time, kept in keyed state.

    A decision is appended when its reading lands, and again when an update that lands later changes its settings.
    Settings reach every part of a controller's readings, so a controller with many readings is handled by many tasks.
    """
    fresh = telemetry.calibrate_readings(readings.filter(~telemetry.is_late())).select(
        "device_id", F.pmod("seq", F.lit(state.PARTS)).cast("int").alias("part"), F.unix_micros("ts").alias("ts"), "seq",
        F.lit(-1).alias("which"), "moisture_pct", "soil_temp", "probe_fault")
    known = telemetry.settings_updates(updates)
    which = F.when(F.col("categorie").isNotNull(), 0).when(F.col("manual_switch").isNotNull(), 1)
    settings = known.select("device_id", F.unix_micros("ts").alias("ts"), "seq", which.alias("which"),
                            F.coalesce("categorie", "manual_switch").alias("value"),
                            F.explode(F.sequence(F.lit(0), F.lit(state.PARTS - 1))).alias("part")).filter("which is not null")
    messages = state.pack_messages(fresh.unionByName(settings, allowMissingColumns=True))
    context = state.keep_state(messages, ["device_id", "part"], state.PackedSettingsInForce())
    decisions = decide(context.withColumn("ts", F.timestamp_micros("ts_us")), classifier, regressor)
    return _start_keyed(decisions, out, DECISION_SCHEMA, ["device_id", "seq"])


def read_decisions(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, out, DECISION_SCHEMA, ["device_id", "seq"])


def read_decision_log(spark: SparkSession, out: str) -> DataFrame:
    """All decisions with the batch that made them; of several for one reading, the last batch's is in force."""
    return read_log(spark, out, DECISION_SCHEMA)


# ---------------------------------------------------------------- dashboard and faults

FEED_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("readings", T.LongType()), T.StructField("last_ts", T.TimestampType()),
    T.StructField("moisture_pct", T.DoubleType()), T.StructField("soil_temp", T.DoubleType())])
FAULT_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("message", T.LongType()), T.StructField("ts", T.TimestampType())])
# Rows of the feed's log also tell when the last reading of the hour landed.
FEED_LOG_SCHEMA = T.StructType([*FEED_SCHEMA, T.StructField("landed_at", T.TimestampType())])
# Complete hours also tell how far arrivals had come when they were written.
COMPLETE_SCHEMA = T.StructType([*FEED_SCHEMA, T.StructField("clock", T.TimestampType())])
FEED_KEYS = ["device_id", "window_start"]


def _hour():
    return F.window("ts", "1 hour")["start"]


def start_dashboard_feed(readings: DataFrame, out: str) -> StreamingQuery:
    """Latest moisture and soil temperature per device and hour, from readings that are not late, with keyed state.

    An hour is appended again whenever a reading changes it, so late files and wrong device clocks change no other hour.
    """
    fresh = telemetry.calibrate_readings(readings.filter(~telemetry.is_late())).select(
        "device_id", state.day_of().alias("day"), F.unix_micros("ts").alias("ts"), "seq",
        F.unix_micros("received_at").alias("landed"), "moisture_pct", "soil_temp")
    hours = state.keep_state(fresh, ["device_id", "day"], state.FeedDay())
    times = {"window_start": "window_us", "last_ts": "last_us", "landed_at": "landed_us"}
    return _start_keyed(hours.withColumns({name: F.timestamp_micros(us) for name, us in times.items()}), out, FEED_LOG_SCHEMA,
                        FEED_KEYS)


def close_windows(spark: SparkSession, out: str) -> None:
    """Append hours to ``out/_complete`` once every further reading of them would be late.

    Call it when all landed files are processed: only then do the arrival times seen so far tell what can still come. Looks only at
    hours that were open or have changed since the last call. A file that lands later and still brings a reading of a complete
    hour adds the corrected hour, which replaces the earlier one when the table is read.
    """
    def complete_at(time):
        return F.col("window_start") + F.expr("INTERVAL 2 HOURS") < F.lit(time)

    log = read_log(spark, out, FEED_LOG_SCHEMA)
    clock, through = log.agg(F.max("landed_at"), F.max(BATCH)).first()
    if clock is None:
        return
    hours = read_newest(spark, out, FEED_LOG_SCHEMA, FEED_KEYS).filter(complete_at(clock))
    # Each call writes one batch, numbered as the last one of the feed that it has seen.
    clock_before, seen = read_log(spark, f"{out}/_complete", COMPLETE_SCHEMA).agg(F.max("clock"), F.max(BATCH)).first()
    if clock_before is not None:
        changed = log.filter((F.col(BATCH) > seen) | ~complete_at(clock_before)).select(*FEED_KEYS).distinct()
        hours = hours.join(changed, FEED_KEYS, "left_semi")
    append_and_compact(hours.select(*FEED_SCHEMA.fieldNames(), F.lit(clock).alias("clock")), f"{out}/_complete", through,
                       COMPLETE_SCHEMA, FEED_KEYS, compact_every=COMPACT_EVERY)


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, out, FEED_LOG_SCHEMA, FEED_KEYS).select(*FEED_SCHEMA.fieldNames())


def read_complete(spark: SparkSession, out: str) -> DataFrame:
    """Hours that no reading can change any more without being late."""
    return read_newest(spark, f"{out}/_complete", COMPLETE_SCHEMA, FEED_KEYS).select(*FEED_SCHEMA.fieldNames())


def fault_events(readings: DataFrame, responses: DataFrame, tanks: DataFrame) -> DataFrame:
    """One row per fault of a message that is not late: device_id, kind, message (its number or time) and ts."""
    def shaped(df: DataFrame, kind, message) -> DataFrame:
        return df.filter(~telemetry.is_late()).select("device_id", kind.alias("kind"), message.alias("message"), "ts") \
            .filter(F.col("kind").isNotNull())

    temp = json_number(parsed_weather()["main"]["temp"])
    weather_kind = (F.when(F.col("status") == -1, F.lit("wifi"))
                    .when(F.col("status") != 200, F.lit("http"))
                    .when(~is_json("payload") | temp.isNull(), F.lit("json")))
    echo_kind = (F.when(F.col("status") == "timeout", F.lit("echo_timeout"))
                 .when(F.col("status") == "out_of_range", F.lit("echo_range")))
    return (shaped(readings, F.when(F.col("soil_temp") == -999.0, F.lit("probe")), F.col("seq"))
            .unionByName(shaped(responses, weather_kind, F.unix_micros("ts")))
            .unionByName(shaped(telemetry.echo_distance(tanks), echo_kind, F.col("seq"))))


def start_fault_alerts(readings: DataFrame, responses: DataFrame, tanks: DataFrame, out: str) -> StreamingQuery:
    """Log the faults of all three streams; repeated messages fall together when the log is read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_and_compact(batch, out, batch_id, FAULT_SCHEMA, ["device_id", "kind", "message"],
                           compact_every=COMPACT_EVERY)

    return _start(fault_events(readings, responses, tanks).writeStream.foreachBatch(write), f"{out}/_checkpoint")


def read_faults(spark: SparkSession, out: str) -> DataFrame:
    """Fault counts per device, hour and kind."""
    faults = read_newest(spark, out, FAULT_SCHEMA, ["device_id", "kind", "message"])
    return faults.groupBy("device_id", _hour().alias("window_start"), "kind").agg(F.count(F.lit(1)).alias("faults"))
