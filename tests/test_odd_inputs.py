"""Rules that the sample tables rarely meet, on small rows made up for each test."""

import datetime as dt
import json

import pytest

from agrospark.operators import sampling, series
from agrospark.plans import daily, models
from agrospark.schema import TABLE_SCHEMAS
from agrospark.sources.payloads import parse_daily_payloads


def write_table(spark, folder, name, rows):
    schema = TABLE_SCHEMAS[name]
    full = [tuple(r.get(f, None) for f in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def test_interpolation_between_repeated_days(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 2, 3)]
    rows = spark.createDataFrame([(1, d, i, v) for i, (d, v) in enumerate(zip(days, (1.0, 2.0, None, 4.0)))],
                                 "site_id bigint, date date, n int, x double")
    got = series.interpolate_linear(rows, ["x"], order=["date", "n"]).orderBy("n").collect()
    assert [r["x"] for r in got] == [1.0, 2.0, 3.0, 4.0]


def test_soil_rule_is_judged_on_the_input_row(spark, tmp_path):
    write_table(spark, tmp_path, "labelled_days", [
        {"site_id": 1, "date": dt.date(2024, 6, 1), "tmin": 10.0, "tmax": 12.0, "tmean": 30.0, "soil_temp": 12.0,
         "pump_status": 0, "irrigation_volume": 0.0}])
    counts = {r[0]: r[1] for r in daily.repair_audit(spark, str(tmp_path)).collect()}
    assert counts["soil_temp"] == 1


def test_fill_value_is_absent_whatever_the_header_says(spark):
    body = {"properties": {"parameter": {"T2M": {"20240101": -999, "20240102": -1, "20240103": 5}}}, "header": {"fill_value": -1}}
    rows = spark.createDataFrame([(1, 1, 0.0, dt.datetime(2024, 2, 1), json.dumps(body))],
                                 "fetch_id bigint, site_id bigint, lat double, fetched_at timestamp, payload string")
    values, _ = parse_daily_payloads(rows)
    assert [r["value"] for r in values.orderBy("date").collect()] == [None, None, 5.0]


def test_a_rejected_tree_stops_scoring(spark, sf001, tmp_path):
    trees = spark.read.parquet(f"{sf001}/model_trees.parquet").collect()
    bad = [r.asDict() | ({"dump": r["dump"].replace('"split": "ETo"', '"split": "nothing"').replace(
        '"split":"ETo"', '"split":"nothing"')} if r["tree_id"] == 0 else {}) for r in trees]
    write_table(spark, tmp_path, "model_trees", bad)
    spark.read.parquet(f"{sf001}/model_cards.parquet").write.parquet(f"{tmp_path}/model_cards.parquet")
    with pytest.raises(ValueError, match="unknown split nothing"):
        models.bundle_version(spark, str(tmp_path))


def test_split_has_exact_parts(spark):
    rows = spark.range(1000).selectExpr("id", "int(id % 4 = 0) AS pump_status")
    parts = {(r["pump_status"], r["split"]): r["count"] for r in
             sampling.stratified_split(rows).groupBy("pump_status", "split").count().collect()}
    assert parts == {(0, "train"): 600, (0, "test"): 150, (1, "train"): 200, (1, "test"): 50}
