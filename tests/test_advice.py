"""Advice jobs against plain recomputation of their rules, and rules met by small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from agrospark.plans import advice, models
from agrospark.schema import INPUT_RANGES, SATELLITE_PARAMETERS
from agrospark.sources.payloads import parse_current_weather, parse_daily_payloads
from tests.frames import assert_same_rows, duckdb_over
from tests.test_odd_inputs import write_table

DAY = dt.timedelta(days=1)

# Advised volumes are registered as the table "scored"; both statements run in DuckDB.
WATER_SAVINGS_SQL = """
WITH told AS (
  SELECT DISTINCT site_id, date, date - days_since_irrigation AS day, last_irrigation_volume_mm AS mm
  FROM irrigation_log WHERE days_since_irrigation >= 0 AND last_irrigation_volume_mm >= 0
), events AS (
  SELECT * FROM told QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY date DESC, mm DESC) = 1
), applied AS (
  SELECT site_id, date_trunc('month', day)::DATE AS month, count(*) AS irrigations, sum(mm) AS applied_mm
  FROM events GROUP BY ALL
), days AS (
  SELECT site_id, date, avg(irrigation_volume_pred) AS mm FROM scored GROUP BY ALL
), advised AS (
  SELECT site_id, date_trunc('month', date)::DATE AS month, count(*) AS advised_days, sum(mm) AS advised_mm
  FROM days GROUP BY ALL
)
SELECT *, applied_mm - advised_mm AS saved_mm FROM applied JOIN advised USING (site_id, month)
"""

CLASS_IN_FORCE_SQL = """
SELECT a.site_id, a.date, coalesce((
  SELECT max_by(c.categorie, (c.date, c.categorie)) FROM crop_plantings c
  WHERE c.site_id = a.site_id AND c.date <= a.date AND c.categorie IN (1, 2, 3)), 2) AS categorie
FROM advice a
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_water_savings(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duckdb_over(base)
    con.register("scored", models.batch_irrigation_scoring(spark, base).toPandas())
    assert_same_rows(advice.water_savings_report(spark, base), con.execute(WATER_SAVINGS_SQL).df())


def test_crop_choice_ignores_the_recorded_class(spark, odd):
    got = {(r["site_id"], r["categorie"]): r for r in advice.crop_choice_water_need(spark, odd).collect()}
    days = spark.read.parquet(f"{odd}/labelled_days.parquet")
    assert {c for _, c in got} == {1, 2, 3} and len(got) == 3 * days.select("site_id").distinct().count()
    from agrospark.operators.scoring import predict_irrigation
    from pyspark.sql import functions as F
    one = predict_irrigation(days.withColumn("categorie", F.lit(3)), *models.bundle_version(spark, odd)).toPandas()
    volumes = one.groupby(["site_id", "date"])["irrigation_volume_pred"].mean().groupby("site_id").agg(["size", "sum", "max"])
    for site, row in volumes.iterrows():
        mine = got[(site, 3)]
        assert mine["days"] == row["size"]
        assert (mine["total_volume"], mine["max_volume"]) == pytest.approx((row["sum"], row["max"]))


def test_site_advice_has_one_row_per_day_and_the_class_in_force(spark, odd, tmp_path):
    got = advice.site_irrigation_advice(spark, odd, out=str(tmp_path / "advice")).toPandas()
    assert not got.duplicated(["site_id", "date"]).any()
    for c in advice.MODEL_MEASURES:
        assert got[c].dropna().between(*INPUT_RANGES[c]).all()
    con = duckdb_over(odd)
    con.register("advice", got)
    both = got.merge(con.execute(CLASS_IN_FORCE_SQL).df().assign(date=lambda d: d["date"].dt.date), on=["site_id", "date"])
    assert len(both) == len(got) and (both["categorie_x"] == both["categorie_y"]).all()


def test_watering_events(spark):
    start = dt.datetime(2025, 5, 1, 23, 59)
    # (pump_status, manual_switch) of consecutive readings of one controller, 20 hours apart.
    states = [(0, 0), (1, 0), (None, 1), (None, 0), (1, 1), (0, 0), (0, 0), (0, 1), (1, 0)]
    rows = [(7, start + i * dt.timedelta(hours=20), i, p, m) for i, (p, m) in enumerate(states)] + [(8, start, 1, 0, 0)]
    df = spark.createDataFrame(rows, "device_id bigint, ts timestamp, seq bigint, pump_status int, manual_switch int")
    got = [tuple(r)[1:] for r in advice.watering_events(df).orderBy("start_seq").collect()]
    at = [r[1] for r in rows]
    assert got == [(1, at[1], at[3], 2, 1, 1, "model"), (4, at[4], at[5], 1, 1, 1, "both"),
                   (7, at[7], None, 2, 1, 1, "manual")]


def test_watering_events_read_the_decision_log(spark):
    start = dt.datetime(2025, 5, 1, 22)
    # One reading a minute across midnight, always watering; then batch 1 switches reading 150 off.
    rows = [(7, start + i * dt.timedelta(minutes=1), i, 1, 0, 0) for i in range(200)]
    rows.append((*rows[150][:3], 0, 0, 1))
    log = spark.createDataFrame(
        rows, "device_id bigint, ts timestamp, seq bigint, pump_status int, manual_switch int, batch_id bigint")
    # What is joined across days grows with days and switches, not with readings.
    spells = advice.watering_spells(log).orderBy("seq").select("seq", "waters", "readings").collect()
    assert [tuple(r) for r in spells] == [(0, True, 120), (120, True, 30), (150, False, 1), (151, True, 49)]
    got = [tuple(r)[1:] for r in advice.watering_events(log).orderBy("start_seq").collect()]
    assert got == [(0, rows[0][1], rows[150][1], 150, 150, 0, "model"), (151, rows[151][1], None, 49, 49, 0, "model")]


def test_controller_plan_uses_the_settings_at_the_end_of_the_day(spark, odd):
    plan = advice.controller_day_plan(spark, odd).toPandas()
    assert not plan.duplicated(["device_id", "day"]).any()
    ups = pd.read_parquet(f"{odd}/app_updates.parquet")
    ups = ups[(ups["channel"].str.strip().str.upper() == "V4") & ups["value"].notna()].sort_values(["ts", "seq"])
    for r in plan.itertuples():
        before = ups[(ups["device_id"] == r.device_id) & (ups["ts"].dt.tz_localize(None) < pd.Timestamp(r.day) + DAY)]
        assert r.surface_m2 == (before["value"].iloc[-1] if len(before) else 0)
    inputs = plan[["ETo", "VPD", "soil_moisture", "soil_temp"]].notna().all(axis=1) & (plan["categorie"] != 0)
    assert (plan["pump_status"].notna() == inputs).all() and (plan["litres"].notna() == inputs).all()


def payload(first: int, last: int, **absent) -> str:
    """A made-up response for days of January 2024; ``absent`` maps a parameter to the days it lacks."""
    return json.dumps({"properties": {"parameter": {
        name: {f"202401{d:02d}": -999 if d in absent.get(name, ()) else 1.5 for d in range(first, last + 1)}
        for name in SATELLITE_PARAMETERS}}})


def test_refetch_ranges(spark, tmp_path):
    def landed(fetch, site, first, last, text):
        return {"fetch_id": fetch, "site_id": site, "lat": 1.0, "lon": 1.0, "fetched_at": dt.datetime(2024, 3, 1),
                "start_date": dt.date(2024, 1, first), "end_date": dt.date(2024, 1, last), "payload": text}

    rows = [landed(1, 1, 1, 10, payload(1, 10, TS=(2, 3), T2M=(3, 4), RH2M=(7,))),
            landed(2, 1, 7, 7, payload(7, 7)), landed(3, 1, 11, 12, "{broken"), landed(4, 2, 1, 3, payload(1, 3))]
    write_table(spark, tmp_path, "weather_payloads", rows + rows[:1])
    got = [tuple(r) for r in advice.satellite_refetch_plan(spark, str(tmp_path)).orderBy("start_date").collect()]
    assert got == [(1, dt.date(2024, 1, 2), dt.date(2024, 1, 4), 3, ["T2M", "TS"]),
                   (1, dt.date(2024, 1, 11), dt.date(2024, 1, 12), 2, list(SATELLITE_PARAMETERS))]


def test_numbers_in_quotes_are_text(spark):
    body = '{"properties": {"parameter": {"T2M": {"20240101": "4.5", "20240102": 5}}}}'
    rows = spark.createDataFrame([(1, 1, 0.0, dt.datetime(2024, 2, 1), body)],
                                 "fetch_id bigint, site_id bigint, lat double, fetched_at timestamp, payload string")
    assert [r["value"] for r in parse_daily_payloads(rows)[0].orderBy("date").collect()] == [None, 5.0]
    bodies = ['{"main": {"temp": "21.5"}}', '{"main": {"temp": 20}, "weather": [{"description": "3 clouds"}]}']
    rows = spark.createDataFrame([(i, dt.datetime(2025, 5, 1), 200, b) for i, b in enumerate(bodies)],
                                 "device_id bigint, ts timestamp, status int, payload string")
    assert [(r["temp"], r["description"]) for r in parse_current_weather(rows)[0].collect()] == [(20.0, "3 clouds")]
