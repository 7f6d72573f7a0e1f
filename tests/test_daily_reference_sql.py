"""Daily jobs against their reference SQL, on the small tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from agrospark.plans import daily, daily_sql
from tests.frames import assert_same_rows, sql_rows

CASES = [
    (daily.agromet_enrichment, daily_sql.STATION_AGROMET_SQL),
    (daily.fao_eto_enrichment, daily_sql.STATION_FAO_ETO_SQL),
    (daily.median_imputation, daily_sql.FEATURE_MEDIAN_FILL_SQL),
    (daily.range_clipping, daily_sql.INPUT_RANGE_CLIP_SQL),
    (daily.physical_coherence_repair, daily_sql.PHYSICAL_REPAIR_SQL),
    (daily.label_coherence_repair, daily_sql.LABEL_REPAIR_SQL),
    (daily.repair_audit, daily_sql.REPAIR_RULE_COUNTS_SQL),
    (daily.site_day_coverage, daily_sql.STATION_SITE_COVERAGE_SQL),
    (daily.calendar_gap_fill, daily_sql.STATION_CALENDAR_FILL_SQL),
    (daily.linear_interpolation, daily_sql.TRAINING_INTERPOLATION_SQL),
    (daily.need_score_labels, daily_sql.NEED_SCORE_LABEL_SQL),
    (daily.volume_labels, daily_sql.CROP_VOLUME_LABEL_SQL),
    (daily.site_irrigation_need, daily_sql.SITE_NEED_SUMMARY_SQL),
    (daily.crop_lookup, daily_sql.CROP_CLASS_LOOKUP_SQL),
    (daily.training_set_validation, daily_sql.TRAINING_VALIDATION_SQL),
    (daily.column_profile, daily_sql.MEASURE_PROFILE_SQL),
    (daily.category_shares, daily_sql.CLASS_SHARE_SQL),
    (daily.category_by_status, daily_sql.CLASS_STATUS_COUNTS_SQL),
    (daily.volume_by_status, daily_sql.STATUS_VOLUME_SQL),
    (daily.decision_summary, daily_sql.SITE_DECISION_SUMMARY_SQL),
    (daily.fit_scaler, daily_sql.FEATURE_SCALER_SQL),
    (daily.class_balance, daily_sql.SPLIT_CLASS_BALANCE_SQL),
    (daily.site_water_balance, daily_sql.WEEKLY_WATER_BALANCE_SQL),
    (daily.chronological_preview, daily_sql.FIRST_ROWS_PER_SITE_SQL),
    (daily.eto_method_comparison, daily_sql.ETO_METHOD_COMPARISON_SQL),
    (daily.site_crop_season_summary, daily_sql.CROP_STAGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql_rows(base, sql), rel=1e-7, abs_tol=1e-7)
