"""Hand-computed cases at thresholds, nulls, ties and empty input, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from agrospark.functions.advisory import advisory_tags
from agrospark.functions.agromet import extraterrestrial_radiation, hargreaves_eto, vapour_pressure_deficit
from agrospark.functions.expr import clip
from agrospark.operators import clean, labels, series, telemetry
from agrospark.operators.ordered import carry_last, hash_rank, position
from agrospark.operators.stats import exact_medians


def _one(spark, ddl, rows):
    return spark.createDataFrame(rows, ddl)


def test_extraterrestrial_radiation_reference_values(spark):
    df = _one(spark, "lat DOUBLE, date DATE", [
        (-20.0, dt.date(2023, 9, 3)),     # day 246
        (36.8065, dt.date(2023, 1, 1)),   # day 1
        (36.8065, dt.date(2023, 6, 21)),  # day 172
        (None, dt.date(2023, 6, 21)),
        (85.0, dt.date(2023, 12, 21)),    # polar night
    ])
    got = [r[0] for r in df.select(extraterrestrial_radiation("lat", "date")).collect()]
    assert got[0] == pytest.approx(32.193996, abs=1e-6)
    assert got[1] == pytest.approx(15.810526, abs=1e-6)
    assert got[2] == pytest.approx(41.743498, abs=1e-6)
    assert got[3] is None
    assert got[4] == 0.0


def test_hargreaves_and_vpd(spark):
    df = _one(spark, "tmin DOUBLE, tmax DOUBLE, tmean DOUBLE, ra DOUBLE, rh DOUBLE", [
        (19.0, 31.0, 25.0, 40.0, 40.0), (10.0, 30.0, 20.0, None, 50.0), (25.0, 20.0, None, 30.0, None)])
    rows = df.select(hargreaves_eto("tmin", "tmax", "tmean", "ra").alias("e"),
                     hargreaves_eto("tmin", "tmax", "tmean", "ra", 0.408).alias("mm"),
                     vapour_pressure_deficit("tmean", "rh").alias("v")).collect()
    assert rows[0]["e"] == pytest.approx(13.640247, abs=1e-6)
    assert rows[0]["mm"] == pytest.approx(13.640247 * 0.408, abs=1e-6)
    assert rows[0]["v"] == pytest.approx(1.900666, abs=1e-6)
    assert rows[1]["e"] is None and rows[1]["v"] == pytest.approx(1.169141, abs=1e-6)
    assert rows[2]["e"] is None and rows[2]["v"] is None


def test_clip_keeps_nulls_and_inverted_bounds(spark):
    df = _one(spark, "x DOUBLE, lo DOUBLE, hi DOUBLE",
              [(1.0, 8.0, 3.0), (5.0, 8.0, 3.0), (9.0, 8.0, 3.0), (None, 1.0, 2.0), (7.0, None, 5.0)])
    got = [r[0] for r in df.select(clip("x", F.col("lo"), F.col("hi"))).collect()]
    assert got == [8.0, 3.0, 3.0, None, 5.0]
    t = _one(spark, "tmean DOUBLE", [(2.0,), (50.0,), (None,)])
    assert [r[0] for r in clean.clip_ranges(t, {"tmean": (5.0, 45.0)}).collect()] == [5.0, 45.0, None]


def test_exact_median_even_count_and_nulls(spark):
    df = _one(spark, "g INT, x DOUBLE", [(1, 1.0), (1, 2.0), (1, 4.0), (1, 10.0), (1, None), (2, None), (3, 7.0)])
    whole = exact_medians(df, ["x"]).collect()[0]["x"]
    assert whole == 4.0
    per = {r["g"]: r["x"] for r in exact_medians(df, ["x"], by=["g"]).collect()}
    assert per[1] == 3.0 and per[3] == 7.0 and 2 not in per
    filled = clean.impute_median(df.filter("g = 1"), ["x"], int_cols=()).orderBy(F.col("x")).collect()
    assert [r["x"] for r in filled] == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_label_repair_cases(spark):
    df = _one(spark, "pump_status INT, irrigation_volume DOUBLE, ETo DOUBLE", [
        (1, 0.0, 1.0), (1, 0.0, 5.0), (1, 0.0, 12.0), (0, 3.0, 4.0), (None, 0.0, 4.0), (1, None, 4.0), (1, 0.0, None)])
    rows = clean.repair_labels(df).collect()
    assert [r["irrigation_volume"] for r in rows] == [2.0, 4.0, 8.0, 0.0, 0.0, None, None]
    assert [r["on_fixed"] for r in rows] == [True, True, True, False, False, False, True]
    assert [r["off_fixed"] for r in rows] == [False, False, False, True, False, False, False]


def test_fill_and_interpolate_by_position(spark):
    vals = [None, 1.0, None, None, 7.0, None]
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=3 * i), v) for i, v in enumerate(vals)]
    rows += [(2, dt.date(2024, 1, 1), None), (2, dt.date(2024, 3, 1), None)]
    df = _one(spark, "site_id INT, date DATE, x DOUBLE", rows)
    filled = series.fill_gaps(df, ["x"]).orderBy("site_id", "date").collect()
    assert [r["x"] for r in filled] == [1.0, 1.0, 1.0, 1.0, 7.0, 7.0, None, None]
    interp = series.interpolate_linear(df, ["x"]).orderBy("site_id", "date").collect()
    assert [r["x"] for r in interp] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0, None, None]


def test_two_level_helpers_match_single_window(spark):
    rows = [(k % 3, i, None if i % 4 else float(i)) for k in range(3) for i in range(200)]
    df = _one(spark, "k INT, i INT, v DOUBLE", rows)
    chunk = F.floor(F.col("i") / 7)
    carried = carry_last(df, ["k"], ["i"], ["v"], chunk, suffix="_f")
    back = carry_last(df, ["k"], ["i"], ["v"], chunk, backward=True, suffix="_b")
    pos = position(df, ["k"], ["i"], chunk)
    for r in carried.collect():
        expected = None if r["i"] < 0 else float(r["i"] - r["i"] % 4)
        assert r["v_f"] == expected
    for r in back.collect():
        nxt = r["i"] + (-r["i"]) % 4
        assert r["v_b"] == (float(nxt) if nxt < 200 else None)
    assert sorted((r["k"], r["position"]) for r in pos.collect()) == sorted((r[0], r[1] + 1) for r in rows)


def test_hash_rank_is_a_permutation_with_small_buckets(spark):
    df = spark.range(5000).withColumn("g", F.col("id") % 2).withColumn("u", F.rand(7))
    ranked = hash_rank(df, ["g"], "u", ["id"], rows_per_bucket=100)
    got = ranked.groupBy("g").agg(F.min("rank"), F.max("rank"), F.count_distinct("rank"), F.count("*")).collect()
    for r in got:
        assert r[1] == 1 and r[2] == r[4] and r[3] == r[4]


def test_need_score_labels_median_split(spark):
    df = _one(spark, "site_id INT, s DOUBLE", [(1, 1.0), (1, 2.0), (1, 2.0), (1, 3.0), (1, None)])
    got = [r["pump_status"] for r in labels.label_pump(df, score="s").orderBy(F.col("s").asc_nulls_first()).collect()]
    assert got == [0, 0, 0, 0, 1]


def test_advisory_tags(spark):
    df = _one(spark, "e DOUBLE, v DOUBLE, m DOUBLE, s DOUBLE, on BOOLEAN, vol DOUBLE", [
        (4.0, 0.15, 48.0, 18.0, False, 0.0), (5.2, 0.42, 35.0, 20.0, True, 9.0),
        (1.0, 0.1, 55.0, 5.0, True, 4.0), (None, None, None, None, True, 4.5)])
    got = [r[0] for r in df.select(advisory_tags("e", "v", "m", "s", F.col("on"), "vol")).collect()]
    assert got == [["no_irrigation"], ["high_eto", "high_vpd", "dry", "hot", "heavy"],
                   ["low_eto", "low_vpd", "optimal", "cold", "light"], ["moderate"]]


def test_telemetry_rules(spark):
    codes = _one(spark, "c INT", [(-1,), (2,), (3,), (8,), (9,), (None,)])
    assert [r[0] for r in codes.select(telemetry.crop_class("c")).collect()] == [0, 1, 2, 3, 0, 0]
    adc = _one(spark, "adc INT, soil_temp DOUBLE", [(0, -999.0), (4095, 20.5), (None, None)])
    cal = telemetry.calibrate_readings(adc).collect()
    assert [r["moisture_pct"] for r in cal] == [100.0, 0.0, None]
    assert [r["probe_fault"] for r in cal] == [True, False, False]
    assert [r["soil_temp"] for r in cal] == [None, 20.5, None]
    echo = telemetry.echo_distance(_one(spark, "echo_us BIGINT", [(0,), (100,), (1000,), (25000,)])).collect()
    assert [r["status"] for r in echo] == ["timeout", "out_of_range", "ok", "out_of_range"]
    assert echo[2]["distance_cm"] == pytest.approx(17.15) and echo[0]["distance_cm"] is None


def test_motor_interlock_sequence(spark):
    # cm -> echo time: distance * 2 / 0.0343; rows (cm, command) from the motor rules
    def us(cm):
        return int(math.ceil(cm * 2 / 0.0343))
    base = dt.datetime(2025, 5, 1)
    rows = [(1, base + dt.timedelta(minutes=i), i, us(cm), cmd, 0, base)
            for i, (cm, cmd) in enumerate([(10, 0), (5, 1), (5, 0), (10, 1)])]
    df = _one(spark, "device_id BIGINT, ts TIMESTAMP, seq BIGINT, echo_us BIGINT, cmd1 INT, cmd2 INT, "
                     "received_at TIMESTAMP", rows)
    got = [(r["motor1"], r["motor2"]) for r in telemetry.motor_states(df).orderBy("seq").collect()]
    assert got == [(1, 0), (1, 1), (0, 0), (0, 1)]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "site_id BIGINT, date DATE, x DOUBLE")
    assert exact_medians(empty, ["x"]).collect()[0]["x"] is None
    assert series.fill_gaps(empty, ["x"]).count() == 0
    assert series.interpolate_linear(empty, ["x"]).count() == 0


def test_canonical_columns_and_coercion(spark):
    raw = _one(spark, "T2M STRING, RH2M STRING, categorie STRING, pump_status STRING",
               [("21.5", "40", "3.7", "1"), ("abc", "NaN", "-2.9", None), (None, "55.5", "1e12", "0.0")])
    named = clean.canonical_columns(raw, {"T2M": "tmean", "RH2M": "humidite"},
                                    required=["tmean", "humidite", "categorie"])
    typed = clean.coerce_types(named, double_cols=["tmean", "humidite"]).collect()
    assert [(r["tmean"], r["humidite"], r["categorie"], r["pump_status"]) for r in typed] == [
        (21.5, 40.0, 3, 1), (None, None, -2, None), (None, 55.5, None, 0)]
    with pytest.raises(ValueError, match="soil_temp"):
        clean.canonical_columns(raw, {}, required=["soil_temp"])


def test_exact_median_on_a_hot_group(spark, monkeypatch):
    import statistics
    from agrospark.operators import stats
    from agrospark.operators.stats import COLUMN, VALUE, exact_median_long
    monkeypatch.setattr(stats, "_MOST", 100)
    # One group holds most rows; values repeat, so ties sit on the band edges.
    hot = spark.range(60000).select(F.lit(0).alias("g"), ((F.col("id") * 7919) % 1013).cast("double").alias(VALUE))
    cold = spark.range(300).select((F.col("id") % 30 + 1).alias("g"), (F.col("id") * 1.5).alias(VALUE))
    long = hot.unionByName(cold).withColumn(COLUMN, F.lit("x"))
    rows = long.collect()
    expected = {}
    for r in rows:
        expected.setdefault(r["g"], []).append(r[VALUE])
    expected = {g: statistics.median(v) for g, v in expected.items()}
    for accuracy in (10000, 10):
        got = {r["g"]: r["median"] for r in exact_median_long(long, ["g", COLUMN], accuracy).collect()}
        assert got == expected
