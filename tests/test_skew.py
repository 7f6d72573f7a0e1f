"""A copy of the training table where one site holds a third of all rows, through the per-site jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from agrospark.plans import daily, daily_sql
from tests.frames import assert_same_rows, sql_rows


@pytest.fixture(scope="module")
def skewed(sf01, tmp_path_factory):
    """Every third row is moved to one site, so that site holds a third of the rows with many repeated days."""
    table = pq.read_table(os.path.join(sf01, "labelled_days.parquet"))
    hot = pa.array([i % 3 == 0 for i in range(table.num_rows)])
    site = pc.if_else(hot, pa.scalar(999, pa.int64()), table["site_id"])
    table = table.set_column(table.schema.get_field_index("site_id"), "site_id", site)
    folder = tmp_path_factory.mktemp("skewed")
    pq.write_table(table, os.path.join(folder, "labelled_days.parquet"))
    return str(folder)


CASES = [
    (daily.need_score_labels, daily_sql.NEED_SCORE_LABEL_SQL),
    (daily.site_irrigation_need, daily_sql.SITE_NEED_SUMMARY_SQL),
    (daily.linear_interpolation, daily_sql.TRAINING_INTERPOLATION_SQL),
    (daily.median_imputation, daily_sql.FEATURE_MEDIAN_FILL_SQL),
    (daily.decision_summary, daily_sql.SITE_DECISION_SUMMARY_SQL),
    (daily.chronological_preview, daily_sql.FIRST_ROWS_PER_SITE_SQL),
    (daily.class_balance, daily_sql.SPLIT_CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_site_matches_reference_sql(spark, skewed, job, sql):
    assert_same_rows(job(spark, skewed), sql_rows(skewed, sql), rel=1e-7, abs_tol=1e-7)


def test_hot_site_quotas_stay_exact(spark, skewed):
    from pyspark.sql import functions as F
    got = daily.balanced_category_assignment(spark, skewed).groupBy("site_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("categorie") == 1).alias("c1"),
        F.count_if(F.col("categorie") == 2).alias("c2")).collect()
    hot = [r for r in got if r["site_id"] == 999][0]
    assert hot["c1"] == hot["n"] * 30 // 100 and hot["c2"] == hot["n"] * 50 // 100
