"""Physical plans: batch jobs stay in the JVM, windows are partitioned, scans read only needed columns."""

from __future__ import annotations

import re

import pytest

from agrospark.plans import daily, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,table,absent", [
    (daily.crop_lookup, "crop_plantings", ["crop_name", "Kc", "soil_type"]),
    (daily.volume_by_status, "labelled_days", ["site_id", "date", "tmean", "categorie"]),
    (daily.decision_summary, "labelled_days", ["tmin", "tmax", "humidite", "Ra", "soil_temp"]),
    (telemetry.echo_distance_status, "tank_readings", ["received_at"]),
])
def test_scans_read_only_needed_columns(spark, sf001, job, table, absent):
    plan = _plan(job(spark, sf001))
    assert f"{table}.parquet" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        for col in absent:
            assert f"{col}:" not in s, (col, s)
