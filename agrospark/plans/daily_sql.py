"""Reference SQL (DuckDB dialect) stating what the daily jobs return.

Each constant is named for what it computes and reads the project tables as
views under their own names. Tests run the jobs and these statements over the
same tables and compare the results.
"""

# Extraterrestrial radiation per station row (FAO-56 eq. 21-25), as a reusable CTE body.
_RA_CTE = """
ra_in AS (
  SELECT *, radians(lat) AS phi, 2 * pi() * dayofyear(date) / 365.0 AS ang FROM station_daily
), ra_a AS (
  SELECT *, 0.409 * sin(ang - 1.39) AS delta, 1 + 0.033 * cos(ang) AS dr FROM ra_in
), ra_b AS (
  SELECT *, -tan(phi) * tan(delta) AS warg FROM ra_a
), ra_c AS (
  SELECT *, acos(CASE WHEN warg > 1 THEN 1.0 WHEN warg < -1 THEN -1.0 ELSE warg END) AS omega FROM ra_b
), ra_d AS (
  SELECT *, (1440.0 / pi()) * 0.082 * dr * (omega * sin(phi) * sin(delta) + cos(phi) * cos(delta) * sin(omega)) AS ra_raw
  FROM ra_c
), with_ra AS (
  SELECT *, CASE WHEN ra_raw < 0 THEN 0.0 ELSE ra_raw END AS Ra FROM ra_d
), with_eto AS (
  SELECT *, 0.0023 * (tmean + 17.8) * sqrt(CASE WHEN tmax - tmin < 0 THEN 0.0 ELSE tmax - tmin END) * Ra AS eto_raw,
         0.6108 * exp(17.27 * tmean / (tmean + 237.3)) AS es
  FROM with_ra
)"""

STATION_AGROMET_SQL = f"""
WITH {_RA_CTE}
SELECT site_id, date, Ra,
       CASE WHEN eto_raw < 0 THEN 0.0 ELSE eto_raw END AS ETo_hargreaves,
       CASE WHEN es - es * humidite / 100 < 0 THEN 0.0 ELSE es - es * humidite / 100 END AS VPD
FROM with_eto
"""

STATION_FAO_ETO_SQL = f"""
WITH {_RA_CTE}, mm AS (
  SELECT *, 0.0023 * (tmean + 17.8) * sqrt(CASE WHEN tmax - tmin < 0 THEN 0.0 ELSE tmax - tmin END) * Ra * 0.408
            AS mm_raw
  FROM with_eto
)
SELECT site_id, date, Ra,
       CASE WHEN eto_raw < 0 THEN 0.0 ELSE eto_raw END AS ETo_hargreaves,
       CASE WHEN mm_raw < 0 THEN 0.0 ELSE mm_raw END AS ETo_mm,
       ETo - CASE WHEN mm_raw < 0 THEN 0.0 ELSE mm_raw END AS eto_gap
FROM mm
"""

FEATURE_MEDIAN_FILL_SQL = """
WITH m AS (
  SELECT median(ETo) AS m_eto, median(VPD) AS m_vpd, median(soil_moisture) AS m_sm,
         median(soil_temp) AS m_st, median(categorie) AS m_cat
  FROM labelled_days
)
SELECT site_id, date, coalesce(ETo, m_eto) AS ETo, coalesce(VPD, m_vpd) AS VPD,
       coalesce(soil_moisture, m_sm) AS soil_moisture, coalesce(soil_temp, m_st) AS soil_temp,
       coalesce(categorie, CAST(trunc(m_cat) AS INTEGER)) AS categorie, pump_status, irrigation_volume
FROM labelled_days, m
"""


def _clip(x: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {x} > {hi} THEN {hi} WHEN {x} < {lo} THEN {lo} ELSE {x} END"


INPUT_RANGE_CLIP_SQL = f"""
WITH s1 AS (
  SELECT *, {_clip('tmean', 'tmin', 'tmax')} AS tmean1 FROM labelled_days
)
SELECT site_id, date,
       {_clip('tmean1', '5.0', '45.0')} AS tmean, {_clip('tmin', '0.0', '40.0')} AS tmin,
       {_clip('tmax', '10.0', '50.0')} AS tmax, {_clip('humidite', '20.0', '95.0')} AS humidite,
       {_clip('Ra', '10.0', '45.0')} AS Ra, {_clip('ETo', '0.5', '12.0')} AS ETo,
       {_clip('VPD', '0.1', '5.0')} AS VPD, {_clip('soil_temp', '5.0', '40.0')} AS soil_temp,
       {_clip('soil_moisture', '10.0', '70.0')} AS soil_moisture, {_clip('categorie', '1', '3')} AS categorie,
       pump_status, irrigation_volume
FROM s1
"""

# Temperature-order, then ETo, then VPD repairs of the training table.
_PHYSICAL_CTE = """
p1 AS (
  SELECT *, coalesce(tmin IS NOT NULL AND tmean IS NOT NULL AND tmax IS NOT NULL
                     AND (tmin > tmean OR tmean > tmax), false) AS tmean_repaired
  FROM labelled_days
), p2 AS (
  SELECT * REPLACE (CASE WHEN tmean_repaired THEN (tmin + tmax) / 2 ELSE tmean END AS tmean) FROM p1
), p3 AS (
  SELECT *, 0.0023 * (tmean + 17.8) * sqrt(CASE WHEN tmax - tmin < 0 THEN 0.0 ELSE tmax - tmin END) * Ra AS e_raw,
            0.6108 * exp(17.27 * tmean / (tmean + 237.3)) AS es
  FROM p2
), p4 AS (
  SELECT *, CASE WHEN e_raw < 0 THEN 0.0 ELSE e_raw END AS e0,
            CASE WHEN es - es * humidite / 100 < 0 THEN 0.0 ELSE es - es * humidite / 100 END AS v0
  FROM p3
), p5 AS (
  SELECT *, CASE WHEN e0 > 12.0 THEN 12.0 WHEN e0 < 0.5 THEN 0.5 ELSE e0 END AS e,
            CASE WHEN v0 > 5.0 THEN 5.0 WHEN v0 < 0.1 THEN 0.1 ELSE v0 END AS v
  FROM p4
), p6 AS (
  SELECT *, coalesce(abs(ETo - e) > 3.0, false) AS eto_repaired, coalesce(abs(VPD - v) > 1.5, false) AS vpd_repaired
  FROM p5
)"""

PHYSICAL_REPAIR_SQL = f"""
WITH {_PHYSICAL_CTE}
SELECT site_id, date, tmean, CASE WHEN eto_repaired THEN e ELSE ETo END AS ETo,
       CASE WHEN vpd_repaired THEN v ELSE VPD END AS VPD, tmean_repaired, eto_repaired, vpd_repaired
FROM p6
"""

LABEL_REPAIR_SQL = """
WITH f AS (
  SELECT *, coalesce(pump_status = 0 AND irrigation_volume > 0, false) AS off_fixed,
            coalesce(pump_status = 1 AND irrigation_volume = 0, false) AS on_fixed
  FROM labelled_days
)
SELECT site_id, date, pump_status,
       CASE WHEN off_fixed THEN 0.0
            WHEN on_fixed THEN CASE WHEN ETo * 0.8 > 8.0 THEN 8.0 WHEN ETo * 0.8 < 2.0 THEN 2.0 ELSE ETo * 0.8 END
            ELSE irrigation_volume END AS irrigation_volume,
       off_fixed, on_fixed
FROM f
"""

REPAIR_RULE_COUNTS_SQL = f"""
WITH {_PHYSICAL_CTE}, counted AS (
  SELECT CAST(count_if(tmean_repaired) AS BIGINT) AS a, CAST(count_if(eto_repaired) AS BIGINT) AS b,
         CAST(count_if(vpd_repaired) AS BIGINT) AS c
  FROM p6
), raw AS (
  SELECT CAST(count_if(coalesce(abs(soil_temp - tmean) > 10.0, false)) AS BIGINT) AS d,
         CAST(count_if(coalesce(pump_status = 0 AND irrigation_volume > 0, false)) AS BIGINT) AS e,
         CAST(count_if(coalesce(pump_status = 1 AND irrigation_volume = 0, false)) AS BIGINT) AS f,
         CAST(count_if(pump_status IS NULL OR irrigation_volume IS NULL) AS BIGINT) AS g
  FROM labelled_days
)
SELECT 'tmean_order' AS rule, a AS corrections FROM counted UNION ALL
SELECT 'eto', b FROM counted UNION ALL
SELECT 'vpd', c FROM counted UNION ALL
SELECT 'soil_temp', d FROM raw UNION ALL
SELECT 'off_volume', e FROM raw UNION ALL
SELECT 'on_volume', f FROM raw UNION ALL
SELECT 'total', a + b + c + d + e + f FROM counted, raw UNION ALL
SELECT 'removed_rows', g FROM raw
"""

STATION_SITE_COVERAGE_SQL = """
WITH per_day AS (
  SELECT site_id, date, count(*) AS n, count_if(tmean IS NULL) AS nt FROM station_daily GROUP BY site_id, date
)
SELECT site_id, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS BIGINT) AS expected_days, count(*) AS present_days,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows, CAST(sum(nt) AS BIGINT) AS null_tmean
FROM per_day GROUP BY site_id
"""

_STATION_MEASURES = ["tmin", "tmax", "tmean", "humidite", "ETo", "soil_temp", "soil_moisture"]


def _fill(c: str) -> str:
    return (f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value({c} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY date "
            f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}")


STATION_CALENDAR_FILL_SQL = f"""
WITH red AS (
  SELECT site_id, date, 1 AS present, {', '.join(f'avg({c}) AS {c}' for c in _STATION_MEASURES)}
  FROM station_daily GROUP BY site_id, date
), span AS (
  SELECT site_id, min(date) AS f, max(date) AS l FROM station_daily GROUP BY site_id
), spine AS (
  SELECT site_id, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS date
  FROM span
), j AS (
  SELECT s.site_id, s.date, r.present IS NOT NULL AS observed, {', '.join(f'r.{c}' for c in _STATION_MEASURES)}
  FROM spine s LEFT JOIN red r ON s.site_id = r.site_id AND s.date = r.date
)
SELECT site_id, date, observed, {', '.join(_fill(c) for c in _STATION_MEASURES)} FROM j
"""

_DAILY_MEASURES = ["tmean", "tmin", "tmax", "humidite", "Ra", "ETo", "VPD", "soil_temp", "soil_moisture"]


def _interp(c: str) -> str:
    w_prev = "OVER (PARTITION BY site_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    w_next = "OVER (PARTITION BY site_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return (f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {w_prev} AS {c}_pp, "
            f"last_value({c} IGNORE NULLS) {w_prev} AS {c}_pv, "
            f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {w_next} AS {c}_np, "
            f"first_value({c} IGNORE NULLS) {w_next} AS {c}_nv")


def _interp_value(c: str) -> str:
    return (f"coalesce({c}, CASE WHEN {c}_pp IS NOT NULL AND {c}_np IS NOT NULL THEN "
            f"{c}_pv + ({c}_nv - {c}_pv) * (pos - {c}_pp) / ({c}_np - {c}_pp) END, {c}_pv, {c}_nv) AS {c}")


TRAINING_INTERPOLATION_SQL = f"""
WITH red AS (
  SELECT site_id, date, {', '.join(f'avg({c}) AS {c}' for c in _DAILY_MEASURES)}
  FROM labelled_days GROUP BY site_id, date
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date) AS pos FROM red
), marks AS (
  SELECT *, {', '.join(_interp(c) for c in _DAILY_MEASURES)} FROM numbered
)
SELECT site_id, date, {', '.join(_interp_value(c) for c in _DAILY_MEASURES)} FROM marks
"""

_NEED_CTE = """
mm AS (
  SELECT site_id, min(soil_moisture) AS a1, max(soil_moisture) AS b1, min(ETo) AS a2, max(ETo) AS b2,
         min(tmean) AS a3, max(tmean) AS b3, min(VPD) AS a4, max(VPD) AS b4
  FROM labelled_days GROUP BY site_id
), normed AS (
  SELECT l.*, (soil_moisture - a1) / nullif(b1 - a1, 0) AS m_n, (ETo - a2) / nullif(b2 - a2, 0) AS e_n,
         (tmean - a3) / nullif(b3 - a3, 0) AS t_n, (VPD - a4) / nullif(b4 - a4, 0) AS v_n
  FROM labelled_days l JOIN mm USING (site_id)
), scored AS (
  SELECT *, 0.40 * (1.0 - m_n) + 0.30 * e_n + 0.15 * t_n + 0.15 * v_n AS need_score FROM normed
), med AS (
  SELECT site_id, median(round(need_score, 9)) AS med FROM scored GROUP BY site_id
), labelled AS (
  SELECT s.* EXCLUDE (pump_status), CASE WHEN round(need_score, 9) > med THEN 1 ELSE 0 END AS pump_status
  FROM scored s LEFT JOIN med USING (site_id)
)"""

NEED_SCORE_LABEL_SQL = f"""
WITH {_NEED_CTE}
SELECT site_id, date, need_score, pump_status FROM labelled
"""

_KC = "CAST(CASE categorie WHEN 1 THEN 0.95 WHEN 2 THEN 1.10 WHEN 3 THEN 1.20 END AS DOUBLE)"

CROP_VOLUME_LABEL_SQL = f"""
SELECT site_id, date, categorie, pump_status, {_KC} AS Kc,
       CASE WHEN pump_status = 1 THEN {_clip(f'ETo * ({_KC})', '0.0', '15.0')} ELSE 0.0 END AS irrigation_volume
FROM labelled_days
"""

SITE_NEED_SUMMARY_SQL = f"""
WITH {_NEED_CTE}, vol AS (
  SELECT site_id, pump_status,
         CASE WHEN pump_status = 1 THEN {_clip(f'ETo * ({_KC})', '0.0', '15.0')} ELSE 0.0 END AS v
  FROM labelled
)
SELECT site_id, count(*) AS days, CAST(count_if(pump_status = 1) AS BIGINT) AS on_days,
       count_if(pump_status = 1) / count(*) AS on_share,
       coalesce(avg(CASE WHEN pump_status = 1 THEN v END), 0.0) AS mean_volume_on,
       coalesce(max(CASE WHEN pump_status = 1 THEN v END), 0.0) AS max_volume_on,
       coalesce(sum(v), 0.0) AS total_volume
FROM vol GROUP BY site_id
"""

CROP_CLASS_LOOKUP_SQL = """
SELECT site_id, date, categorie,
       CAST(CASE categorie WHEN 1 THEN 0.95 WHEN 2 THEN 1.10 WHEN 3 THEN 1.20 END AS DOUBLE) AS class_kc,
       CASE categorie WHEN 1 THEN 120 WHEN 2 THEN 60 WHEN 3 THEN 80 END AS class_root_depth_cm,
       coalesce(categorie IN (1, 2, 3), false) AS known
FROM crop_plantings
"""

_RANGES = [("tmean", 5.0, 45.0), ("tmin", 0.0, 40.0), ("tmax", 10.0, 50.0), ("humidite", 20.0, 95.0),
           ("Ra", 10.0, 45.0), ("ETo", 0.5, 12.0), ("VPD", 0.1, 5.0), ("soil_temp", 5.0, 40.0),
           ("soil_moisture", 10.0, 70.0), ("categorie", 1, 3)]

_CHECKS = []
for _c, _lo, _hi in _RANGES:
    _CHECKS.append(f"SELECT 'nulls' AS \"check\", '{_c}' AS \"column\", 'error' AS severity, "
                   f"count_if({_c} IS NULL) AS failing FROM labelled_days")
    _CHECKS.append(f"SELECT 'range', '{_c}', 'error', count_if({_c} < {_lo} OR {_c} > {_hi}) FROM labelled_days")
_CHECKS.append("SELECT 'class_present', 'pump_status', 'error', "
               "CAST(count_if(pump_status = 0) = 0 AS INTEGER) + CAST(count_if(pump_status = 1) = 0 AS INTEGER) "
               "FROM labelled_days")
_CHECKS.append("SELECT 'volume_range', 'irrigation_volume', 'error', "
               "count_if(irrigation_volume < 0 OR irrigation_volume > 15) FROM labelled_days")
_CHECKS.append("SELECT 'off_with_volume', 'irrigation_volume', 'error', "
               "count_if(pump_status = 0 AND irrigation_volume > 0) FROM labelled_days")
_CHECKS.append("SELECT 'on_without_volume', 'irrigation_volume', 'warning', "
               "count_if(pump_status = 1 AND irrigation_volume = 0) FROM labelled_days")
_CHECKS.append("SELECT 'tmin_above_tmax', 'tmin', 'warning', count_if(tmin > tmax) FROM labelled_days")

TRAINING_VALIDATION_SQL = f"""
WITH checks AS (
  {' UNION ALL '.join(_CHECKS)}
)
SELECT "check", "column", severity, CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM checks
UNION ALL
SELECT 'overall', NULL, 'error', CAST(count_if(severity = 'error' AND failing > 0) AS BIGINT),
       count_if(severity = 'error' AND failing > 0) = 0
FROM checks
"""

_PROFILE_COLUMNS = _DAILY_MEASURES + ["categorie", "pump_status", "irrigation_volume"]

MEASURE_PROFILE_SQL = f"""
WITH long AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM labelled_days"
                      for c in _PROFILE_COLUMNS)}
), span AS (
  SELECT min(date) AS first_date, max(date) AS last_date FROM labelled_days
)
SELECT column_name, count(*) AS row_count, CAST(count_if(v IS NULL) AS BIGINT) AS null_count,
       count(DISTINCT v) AS distinct_count, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, stddev_samp(v) AS stddev_value, any_value(first_date) AS first_date,
       any_value(last_date) AS last_date
FROM long, span GROUP BY column_name
"""

CLASS_SHARE_SQL = """
WITH t AS (SELECT count(*) AS total FROM labelled_days), c(categorie) AS (VALUES (1), (2), (3))
SELECT c.categorie, count(l.categorie) AS row_count,
       CASE WHEN any_value(t.total) = 0 THEN 0.0 ELSE 100.0 * count(l.categorie) / any_value(t.total) END AS share_pct
FROM c CROSS JOIN t LEFT JOIN labelled_days l ON l.categorie = c.categorie
GROUP BY c.categorie
"""

CLASS_STATUS_COUNTS_SQL = """
WITH c(categorie) AS (VALUES (1), (2), (3))
SELECT c.categorie, count(*) FILTER (WHERE l.pump_status = 0) AS off_count,
       count(*) FILTER (WHERE l.pump_status = 1) AS on_count,
       count(*) FILTER (WHERE l.pump_status = 0) = 0 OR count(*) FILTER (WHERE l.pump_status = 1) = 0 AS lacking
FROM c LEFT JOIN labelled_days l ON l.categorie = c.categorie
GROUP BY c.categorie
"""

STATUS_VOLUME_SQL = """
WITH s(pump_status) AS (VALUES (0), (1))
SELECT s.pump_status, count(l.pump_status) AS row_count, avg(l.irrigation_volume) AS mean_volume
FROM s LEFT JOIN labelled_days l ON l.pump_status = s.pump_status
GROUP BY s.pump_status
"""

SITE_DECISION_SUMMARY_SQL = """
SELECT site_id, count(*) AS total, CAST(count_if(pump_status = 1) AS BIGINT) AS on_count,
       CAST(count_if(pump_status = 0) AS BIGINT) AS off_count,
       count_if(pump_status = 1) / count(*) AS on_share, count_if(pump_status = 0) / count(*) AS off_share,
       coalesce(avg(CASE WHEN pump_status = 1 THEN irrigation_volume END), 0.0) AS mean_volume_on,
       coalesce(max(CASE WHEN pump_status = 1 THEN irrigation_volume END), 0.0) AS max_volume_on
FROM labelled_days WHERE pump_status IN (0, 1) GROUP BY site_id
"""

FEATURE_SCALER_SQL = """
WITH f AS (
  SELECT 0 AS position, 'ETo' AS feature, avg(ETo) AS mean, stddev_pop(ETo) AS sd FROM labelled_days UNION ALL
  SELECT 1, 'VPD', avg(VPD), stddev_pop(VPD) FROM labelled_days UNION ALL
  SELECT 2, 'soil_moisture', avg(soil_moisture), stddev_pop(soil_moisture) FROM labelled_days UNION ALL
  SELECT 3, 'soil_temp', avg(soil_temp), stddev_pop(soil_temp) FROM labelled_days UNION ALL
  SELECT 4, 'categorie', avg(CAST(categorie AS DOUBLE)), stddev_pop(CAST(categorie AS DOUBLE)) FROM labelled_days
)
SELECT position, feature, mean, CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END AS scale FROM f
"""

SPLIT_CLASS_BALANCE_SQL = """
WITH n AS (
  SELECT CAST(count_if(pump_status = 0) AS BIGINT) AS n0, CAST(count_if(pump_status = 1) AS BIGINT) AS n1,
         count(*) AS n
  FROM labelled_days WHERE pump_status IN (0, 1)
), t AS (
  SELECT *, (n + 4) // 5 AS tt FROM n
), q AS (
  SELECT *, CASE WHEN n = 0 THEN 0 ELSE (tt * n0) // n END AS f0, CASE WHEN n = 0 THEN 0 ELSE (tt * n1) // n END AS f1,
         CASE WHEN n = 0 THEN 0 ELSE (tt * n0) % n END AS r0, CASE WHEN n = 0 THEN 0 ELSE (tt * n1) % n END AS r1
  FROM t
), s AS (
  SELECT n0, n1, n0 < 2 OR n1 < 2 AS flat, tt,
         f0 + CASE WHEN tt - f0 - f1 >= 1 AND r0 >= r1 THEN 1 ELSE 0 END AS t0,
         f1 + CASE WHEN tt - f0 - f1 >= 1 AND r1 > r0 THEN 1 ELSE 0 END AS t1
  FROM q
)
SELECT split, pump_status, row_count,
       CASE WHEN sum(row_count) OVER (PARTITION BY split) = 0 THEN 0.0
            ELSE row_count / sum(row_count) OVER (PARTITION BY split) END AS share
FROM (
  SELECT 'all' AS split, 0 AS pump_status, n0 AS row_count FROM s UNION ALL
  SELECT 'all', 1, n1 FROM s UNION ALL
  SELECT 'test', 0, t0 FROM s WHERE NOT flat UNION ALL
  SELECT 'test', 1, t1 FROM s WHERE NOT flat UNION ALL
  SELECT 'train', 0, n0 - t0 FROM s WHERE NOT flat UNION ALL
  SELECT 'train', 1, n1 - t1 FROM s WHERE NOT flat
)
"""

WEEKLY_WATER_BALANCE_SQL = f"""
WITH d AS (
  SELECT site_id, date, avg(ETo * ({_KC})) AS demand, avg(irrigation_volume) AS applied
  FROM labelled_days GROUP BY site_id, date
)
SELECT site_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days, sum(demand) AS demand_mm,
       sum(applied) AS applied_mm, sum(applied) - sum(demand) AS balance_mm
FROM d WHERE demand IS NOT NULL AND applied IS NOT NULL GROUP BY ALL
"""

# Rows sharing a date take consecutive numbers, so (site_id, date, row_no) is the same whatever
# order ties get.
FIRST_ROWS_PER_SITE_SQL = """
SELECT site_id, date, row_no FROM (
  SELECT site_id, date, CAST(row_number() OVER (PARTITION BY site_id ORDER BY date) AS INTEGER) AS row_no
  FROM labelled_days
) WHERE row_no <= 5
"""

ETO_METHOD_COMPARISON_SQL = f"""
WITH {_RA_CTE}, d AS (
  SELECT site_id, CAST(date_trunc('month', date) AS DATE) AS month, ETo AS supplied,
         CASE WHEN eto_raw < 0 THEN 0.0 ELSE eto_raw END AS raw
  FROM with_eto WHERE ETo IS NOT NULL AND eto_raw IS NOT NULL
)
SELECT site_id, month, count(*) AS days, avg(supplied) AS mean_eto, avg(raw * 0.408) AS mean_eto_mm,
       avg(supplied) - avg(raw * 0.408) AS mean_gap,
       CASE WHEN sum(raw) = 0 THEN NULL ELSE sum(supplied) / sum(raw) END AS fitted_factor
FROM d GROUP BY site_id, month
"""

CROP_STAGE_SUMMARY_SQL = """
WITH stages AS (SELECT DISTINCT site_id, date, growth_stage FROM crop_plantings), days AS (
  SELECT site_id, date, avg(ETo) AS eto, avg(irrigation_volume) AS volume,
         avg(CASE WHEN pump_status IN (0, 1) THEN CAST(pump_status AS DOUBLE) END) AS on_share
  FROM labelled_days GROUP BY site_id, date
)
SELECT d.site_id, s.growth_stage, count(*) AS days, avg(d.eto) AS mean_eto, avg(d.volume) AS mean_volume,
       avg(d.on_share) AS on_share
FROM days d JOIN stages s ON s.site_id = d.site_id AND s.date = d.date
GROUP BY d.site_id, s.growth_stage
"""
