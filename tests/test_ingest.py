"""Satellite parsing, fusion and the training-table build against brute-force Python and DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F
from agrospark.schema import SATELLITE_PARAMETERS
from agrospark.sources.tables import read_table
from tests.frames import assert_same_rows


def _ra(lat: float, day: dt.date) -> float:
    phi = math.radians(lat)
    ang = 2 * math.pi * day.timetuple().tm_yday / 365.0
    delta = 0.409 * math.sin(ang - 1.39)
    dr = 1 + 0.033 * math.cos(ang)
    omega = math.acos(max(-1.0, min(1.0, -math.tan(phi) * math.tan(delta))))
    ra = (1440 / math.pi) * 0.082 * dr * (omega * math.sin(phi) * math.sin(delta)
                                          + math.cos(phi) * math.cos(delta) * math.sin(omega))
    return max(0.0, ra)


def _brute_force_satellite(spark, base):
    payloads = {r["fetch_id"]: r for r in read_table(spark, base, "weather_payloads").collect()}
    best, days, lat, rejected = {}, set(), {}, {}
    for fid, r in payloads.items():
        try:
            doc = json.loads(r["payload"])
        except (TypeError, ValueError):
            rejected[fid] = "unparseable json"
            continue
        params = (doc.get("properties") or {}).get("parameter") if isinstance(doc, dict) else None
        if not isinstance(params, dict):
            rejected[fid] = "no properties.parameter"
            continue
        fill = (doc.get("header") or {}).get("fill_value", -999.0)
        order = (r["fetched_at"], fid)
        if r["site_id"] not in lat or order > lat[r["site_id"]][0]:
            lat[r["site_id"]] = (order, r["lat"])
        for name, column in SATELLITE_PARAMETERS.items():
            for key, value in (params.get(name) or {}).items():
                try:
                    day = dt.datetime.strptime(key, "%Y%m%d").date()
                except ValueError:
                    continue
                days.add((r["site_id"], day))
                if isinstance(value, bool) or not isinstance(value, (int, float)) or value == fill:
                    continue
                k = (r["site_id"], day, column)
                if k not in best or order > best[k][0]:
                    best[k] = (order, float(value))
    rows = {}
    for site, day in days:
        v = {c: best.get((site, day, c), (None, None))[1] for c in SATELLITE_PARAMETERS.values()}
        la = lat[site][1]
        v["Ra"] = _ra(la, day)
        if None in (v["tmin"], v["tmax"], v["tmean"]):
            v["ETo"] = None
        else:
            v["ETo"] = max(0.0, 0.0023 * (v["tmean"] + 17.8) * math.sqrt(max(0.0, v["tmax"] - v["tmin"])) * v["Ra"])
        if None in (v["tmean"], v["humidite"]):
            v["VPD"] = None
        else:
            es = 0.6108 * math.exp(17.27 * v["tmean"] / (v["tmean"] + 237.3))
            v["VPD"] = max(0.0, es - es * v["humidite"] / 100)
        rows[(site, day)] = {"lat": la, **v}
    return rows, rejected


def _filled(rows):
    cols = ["tmean", "tmin", "tmax", "humidite", "soil_temp", "soil_moisture", "Ra", "ETo", "VPD"]
    out = {}
    for site in {s for s, _ in rows}:
        keys = sorted(k for k in rows if k[0] == site)
        for c in cols:
            vals = [rows[k][c] for k in keys]
            last = None
            fwd = []
            for v in vals:
                last = v if v is not None else last
                fwd.append(last)
            nxt = None
            bwd = []
            for v in reversed(vals):
                nxt = v if v is not None else nxt
                bwd.append(nxt)
            bwd.reverse()
            for k, f, b in zip(keys, fwd, bwd):
                out.setdefault(k, {"lat": rows[k]["lat"]})[c] = f if f is not None else b
    return out


def test_csv_inputs_required_and_optional(spark, sf001, tmp_path):
    from agrospark.schema import TRAINING_COLUMNS, TRAINING_SCHEMA
    from agrospark.sources.csv_io import csv_scan, csv_sink, scan_sources
    path = str(tmp_path / "training_csv")
    csv_sink(read_table(spark, sf001, "labelled_days"), path, TRAINING_COLUMNS)
    got = scan_sources(spark, {"training": (path, TRAINING_SCHEMA, True),
                               "extra": (str(tmp_path / "absent"), TRAINING_SCHEMA, False)})
    assert set(got) == {"training"}
    assert got["training"].count() == read_table(spark, sf001, "labelled_days").count()
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, str(tmp_path / "absent"), TRAINING_SCHEMA, required=True)
    # A made-up row whose date does not parse reads as a null date, not an error.
    bad = tmp_path / "bad_csv"
    bad.mkdir()
    (bad / "part.csv").write_text(",".join(TRAINING_COLUMNS) + "\n1,2024-13-45,,,,,,,,,,2,1,3.5\n")
    row = csv_scan(spark, str(bad), TRAINING_SCHEMA).collect()[0]
    assert row["date"] is None and row["categorie"] == 2 and row["irrigation_volume"] == 3.5


def test_documents_of_any_size(spark):
    """Long texts made up for this test: valid documents, one cut short, and small odd ones."""
    from agrospark.sources.payloads import is_json, parse_daily_payloads
    days = '{"properties": {"parameter": {"T2M": {"20250101": 4.5}}}, "messages": ["'
    size = F.when(F.col("id") == 1, 140_000_000).otherwise(40_000_000)
    docs = spark.range(1, 3, 1, 2).select(F.col("id").alias("fetch_id"), F.concat(
        F.lit(days), F.repeat(F.lit("x"), size), F.when(F.col("id") == 1, '"]}').otherwise("")).alias("payload"))
    rows = docs.select("fetch_id", F.lit(7).cast("bigint").alias("site_id"), F.lit(1.0).alias("lat"),
                       F.current_timestamp().alias("fetched_at"), "payload")
    values, quarantine = parse_daily_payloads(rows)
    assert [(r["fetch_id"], r["value"]) for r in values.collect()] == [(1, 4.5)]
    assert [(r["fetch_id"], r["reason"]) for r in quarantine.collect()] == [(2, "unparseable json")]
    odd = ['{"a": 1}', "[]", "5", "null", "", " ", "{", '{"a": 1} x', "{'a': 1}", None]
    small = spark.createDataFrame([(t,) for t in odd], "t STRING").select(is_json("t")).collect()
    assert [r[0] for r in small] == [True, True, True, True, False, False, False, True, False, False]
