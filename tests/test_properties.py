"""Generated-input properties: clipping is idempotent, quotas are exact, OFF means no water."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agrospark.functions.expr import clip
from agrospark.operators import clean, sampling

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
maybe_float = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))


@FAST
@given(values=st.lists(maybe_float, min_size=1, max_size=30),
       lo=st.floats(min_value=-100, max_value=0), width=st.floats(min_value=0, max_value=100))
def test_clip_is_idempotent_and_bounded(spark, values, lo, width):
    hi = lo + width
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    once = df.select(clip("x", lo, hi).alias("x"))
    rows = [r[0] for r in once.select("x", clip("x", lo, hi).alias("y")).collect()]
    twice = [r[0] for r in once.select(clip("x", lo, hi)).collect()]
    assert rows == twice
    for v, r in zip(values, rows):
        assert (v is None and r is None) or (lo <= r <= hi)


@FAST
@given(sizes=st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=5),
       seed=st.integers(min_value=0, max_value=1000))
def test_quotas_are_exact_for_any_group_sizes(spark, sizes, seed):
    rows = [(g, i) for g, n in enumerate(sizes) for i in range(n)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "site_id INT, i INT")
    got = sampling.assign_categories(df, by=("site_id",), seed=seed).groupBy("site_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("categorie") == 1).alias("c1"),
        F.count_if(F.col("categorie") == 2).alias("c2"), F.count_if(F.col("categorie") == 3).alias("c3")).collect()
    for r in got:
        assert (r["c1"], r["c2"], r["c3"]) == (r["n"] * 30 // 100, r["n"] * 50 // 100,
                                               r["n"] - r["n"] * 30 // 100 - r["n"] * 50 // 100)


@FAST
@given(rows=st.lists(st.tuples(st.sampled_from([0, 1, None]), maybe_float, maybe_float), min_size=1, max_size=30))
def test_off_rows_keep_no_water_after_repair(spark, rows):
    df = spark.createDataFrame(rows, "pump_status INT, irrigation_volume DOUBLE, ETo DOUBLE")
    out = clean.repair_labels(df).collect()
    for r in out:
        if r["pump_status"] == 0 and r["irrigation_volume"] is not None:
            assert r["irrigation_volume"] <= 0
        if r["on_fixed"] and r["irrigation_volume"] is not None:
            assert 2.0 <= r["irrigation_volume"] <= 8.0
