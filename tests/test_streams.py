"""Streaming jobs against their batch counterparts, over several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrospark.operators import telemetry
from agrospark.sources.tables import read_table
from agrospark.streaming import jobs, state
from tests.frames import assert_same_rows

STATIC = ["model_trees", "model_cards"]


def split_copy(src: str, dst: str, name: str, parts: int, order: str | None = "received_at",
               keep: int | None = None) -> None:
    """Copy table ``name`` into ``dst/name.parquet/`` as ``parts`` files in landing order."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    if order:
        table = table.sort_by([(order, "ascending")])
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts if keep is None else keep):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"part-{i:04d}.parquet"))


def add_parts(src: str, dst: str, name: str, parts: int, order: str = "received_at") -> None:
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by([(order, "ascending")])
    folder = os.path.join(dst, f"{name}.parquet")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)


@pytest.fixture
def split_base(tmp_path, sf001):
    base = str(tmp_path / "tables")
    os.makedirs(base)
    for name in STATIC:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    return base


def _fresh(spark, base):
    r = read_table(spark, base, "sensor_readings").dropDuplicates(["device_id", "seq"])
    return r.filter(~telemetry.is_late())


def land_newest_first(base: str, name: str) -> None:
    """Rename the files of a table so that streams read them in the opposite order."""
    folder = os.path.join(base, f"{name}.parquet")
    files = sorted(os.listdir(folder))
    for i, file in enumerate(files):
        os.rename(os.path.join(folder, file), os.path.join(folder, f"part-{len(files) - i:04d}-turned.parquet"))
        os.utime(os.path.join(folder, f"part-{len(files) - i:04d}-turned.parquet"), (1e9 - i, 1e9 - i))


def test_decision_state_holds_many_days_in_one_record():
    """Every look into the state has a price, so readings of some weeks take few of them."""
    looks = []

    class Periods(dict):
        def getValue(self, key):
            looks.append(key)
            return self[key]

        def updateValue(self, key, value):
            looks.append(key)
            self[key] = value

    settings = SimpleNamespace(exists=lambda: False, update=lambda value: None)
    processor = state.SettingsInForce()
    processor.init(SimpleNamespace(getValueState=lambda *_: settings, getMapState=lambda *_: Periods()))
    rows = pd.DataFrame({"ts": np.arange(60) * state.DAY_US, "seq": np.arange(60), "which": -1, "value": 0, "moisture_pct": 30.0,
                         "soil_temp": 20.0, "probe_fault": False})
    found = [pd.concat(processor.handleInputRows((7,), iter([rows[a:b]]), None)) for a, b in ((0, 59), (59, 60))]
    assert [f["seq"].tolist() for f in found] == [list(range(59)), [59]] and len(looks) < 10
    assert not list(processor.handleInputRows((7,), iter([rows]), None))


def test_messages_of_a_controller_reach_its_state_in_few_rows(spark):
    ids = spark.range(4000)
    messages = ids.select((F.col("id") % 5).alias("device_id"), (F.col("id") % 4).cast("int").alias("part"), F.col("id").alias("ts"),
                          F.col("id").alias("seq"), F.when(F.col("id") < 100, 0).otherwise(-1).alias("which"),
                          F.lit(30.0).alias("moisture_pct"), F.lit(None).cast("double").alias("soil_temp"),
                          F.lit(False).alias("probe_fault"), F.lit(2).alias("value"))
    packed = state.pack_messages(messages).collect()
    assert len(packed) == 2 * 20
    settings, readings = (np.concatenate([np.frombuffer(r[name], kind) for r in packed]) for name, kind in (
        ("settings", state.SettingsInForce.setting), ("readings", state.SettingsInForce.reading)))
    assert sorted(settings["seq"]) == list(range(100)) and sorted(readings["seq"]) == list(range(100, 4000))
    assert np.isnan(readings["soil_temp"]).all() and (readings["moisture_pct"] == 30.0).all()
