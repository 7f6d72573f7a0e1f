"""Properties of the seeded random jobs and the approximate variants, on the test tables."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from agrospark.operators import sampling
from agrospark.plans import daily
from agrospark.sources.tables import read_table, table_path


def _sorted_values(base: str, sql: str) -> list[float]:
    return [r[0] for r in duckdb.connect().execute(sql.format(t=table_path(base, "labelled_days"))).fetchall()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_quotas_are_exact_and_seeded(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = daily.balanced_category_assignment(spark, base)
    counts = got.groupBy("site_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("categorie") == 1).alias("c1"),
        F.count_if(F.col("categorie") == 2).alias("c2"), F.count_if(F.col("categorie") == 3).alias("c3")).collect()
    for r in counts:
        assert r["c1"] == r["n"] * 30 // 100 and r["c2"] == r["n"] * 50 // 100
        assert r["c1"] + r["c2"] + r["c3"] == r["n"]
    assert got.count() == read_table(spark, base, "labelled_days").count()
    # The same seed on a different partitioning gives the same assignment.
    df = read_table(spark, base, "labelled_days").drop("categorie")
    a = sampling.assign_categories(df.repartition(3), seed=42).select("site_id", "date", "categorie", "tmean")
    b = sampling.assign_categories(df.repartition(11, "date"), seed=42).select("site_id", "date", "categorie", "tmean")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    c = sampling.assign_categories(df, seed=7).select("site_id", "date", "categorie", "tmean")
    assert sorted(map(tuple, a.collect()), key=str) != sorted(map(tuple, c.collect()), key=str)


def test_seven_rows_get_two_three_two(spark):
    df = spark.createDataFrame([(1, i) for i in range(7)], "site_id INT, i INT")
    got = sorted(r[0] for r in sampling.assign_categories(df, seed=1).select("categorie").collect())
    assert got == [1, 1, 2, 2, 2, 3, 3]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stratified_split_counts(spark, request, folder):
    base = request.getfixturevalue(folder)
    split = daily.stratified_split(spark, base)
    n0, n1 = [split.filter(F.col("pump_status") == c).count() for c in (0, 1)]
    n = n0 + n1
    t = math.ceil(0.2 * n - 1e-12)
    test = split.filter(F.col("split") == "test")
    t0, t1 = [test.filter(F.col("pump_status") == c).count() for c in (0, 1)]
    assert t0 + t1 == t
    assert abs(t0 - t * n0 / n) < 1 and abs(t1 - t * n1 / n) < 1
    assert split.count() == n
    again = daily.stratified_split(spark, base)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_sample_is_exact_and_repeatable(spark, sf001):
    a = daily.random_row_sample(spark, sf001)
    b = sampling.sample_rows(read_table(spark, sf001, "labelled_days").repartition(5), n=5, seed=42)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert len(rows_a) == 5
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    tiny = spark.createDataFrame([(1,), (1,), (2,)], "x INT")
    assert sorted(r[0] for r in sampling.sample_rows(tiny, n=5).collect()) == [1, 1, 2]


def test_approx_median_within_rank_band(spark, sf01):
    got = daily.median_imputation_approx(spark, sf01)
    raw = read_table(spark, sf01, "labelled_days")
    nulls = raw.filter(F.col("ETo").isNull()).select("site_id", "date").limit(1).collect()
    values = _sorted_values(sf01, "SELECT ETo FROM '{t}' WHERE ETo IS NOT NULL ORDER BY 1")
    k = len(values)
    lo = values[max(1, min(k, math.floor(0.49 * k))) - 1]
    hi = values[max(1, min(k, math.ceil(0.51 * k))) - 1]
    fill = got.join(raw.filter(F.col("ETo").isNull()).select("site_id", "date"), ["site_id", "date"]) \
        .select("ETo").distinct().collect()
    assert nulls and len(fill) == 1 and lo <= fill[0][0] <= hi


def test_need_labels_approx_agree_outside_band(spark, sf01):
    exact = daily.need_score_labels(spark, sf01).withColumnRenamed("pump_status", "exact")
    approx = daily.need_score_labels_approx(spark, sf01).withColumnRenamed("pump_status", "approx")
    j = exact.join(approx.select("site_id", "date", "need_score", "approx"), ["site_id", "date", "need_score"])
    diff = j.filter(F.col("exact") != F.col("approx")).count()
    total = exact.count()
    assert diff <= 0.03 * total


def test_profile_approx_distinct_within_five_percent(spark, sf01):
    prof = daily.column_profile_approx(spark, sf01)
    raw = read_table(spark, sf01, "labelled_days")
    exact = {(r["site_id"]): r["d"] for r in raw.groupBy("site_id").agg(F.count_distinct("tmean").alias("d")).collect()}
    for r in prof.filter(F.col("column_name") == "tmean").collect():
        d = exact[r["site_id"]]
        assert abs(r["approx_distinct"] - d) <= 0.05 * d


def test_soil_temp_repair_bounds(spark, odd):
    out = daily.soil_temp_repair(spark, odd)
    bad = out.filter(F.col("repaired") & ((F.col("soil_temp") < 5) | (F.col("soil_temp") > 40))).count()
    assert bad == 0
    again = daily.soil_temp_repair(spark, odd)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_soil_temp_repair_flags_and_unrepaired_values(spark, sf01):
    from tests.frames import sql_rows
    out = daily.soil_temp_repair(spark, sf01)
    expected = sql_rows(sf01, """
        SELECT site_id, date, tmean, soil_temp, coalesce(abs(soil_temp - tmean) > 10, false) AS repaired
        FROM labelled_days""")
    keep = out.filter(~F.col("repaired"))
    from tests.frames import assert_same_rows
    assert_same_rows(keep, expected[~expected["repaired"]])
    assert out.filter("repaired").count() == int(expected["repaired"].sum())


def test_class_balance_with_a_single_row_of_a_class(spark, tmp_path):
    from agrospark.plans import daily
    rows = spark.range(11).selectExpr("id AS site_id", "DATE'2024-01-01' AS date", "CAST(id = 3 AS INT) AS pump_status")
    rows.write.parquet(str(tmp_path / "labelled_days.parquet"))
    got = {(r["split"], r["pump_status"]): r["row_count"] for r in daily.class_balance(spark, str(tmp_path)).collect()}
    assert (got["all", 0], got["all", 1]) == (10, 1)
    assert got["test", 0] + got["test", 1] == 3
    assert all(got["train", s] + got["test", s] == got["all", s] for s in (0, 1))
