"""Reference SQL (DuckDB dialect) stating what the station and attribute jobs return."""


def _clip(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN {x} > {hi} THEN {hi} WHEN {x} < {lo} THEN {lo} ELSE {x} END"


STATION_PREPARED_SQL = f"""
WITH c AS (
  SELECT site_id, date, station_id, lat,
         {_clip('tmin', -5.0, 30.0)} AS tmin, {_clip('tmax', 10.0, 45.0)} AS tmax,
         {_clip('tmean', 0.0, 40.0)} AS tmean, {_clip('humidite', 20.0, 100.0)} AS humidite,
         {_clip('ETo', 0.5, 12.0)} AS ETo, {_clip('solar_radiation', 5.0, 45.0)} AS solar_radiation,
         {_clip('wind_speed', 0.0, 10.0)} AS wind_speed, {_clip('soil_temp', 0.0, 40.0)} AS soil_temp,
         {_clip('soil_moisture', 10.0, 50.0)} AS soil_moisture
  FROM station_daily
), a AS (
  SELECT *, radians(lat) AS phi, 2 * pi() * dayofyear(date) / 365.0 AS ang,
         0.6108 * exp(17.27 * tmean / (tmean + 237.3)) AS es
  FROM c
), b AS (
  SELECT *, 0.409 * sin(ang - 1.39) AS delta, 1 + 0.033 * cos(ang) AS dr FROM a
), o AS (
  SELECT *, acos(CASE WHEN -tan(phi) * tan(delta) > 1 THEN 1.0 WHEN -tan(phi) * tan(delta) < -1 THEN -1.0
                      ELSE -tan(phi) * tan(delta) END) AS omega
  FROM b
), r AS (
  SELECT *, (1440.0 / pi()) * 0.082 * dr * (omega * sin(phi) * sin(delta) + cos(phi) * cos(delta) * sin(omega))
            AS ra_raw
  FROM o
)
SELECT site_id, date, station_id, lat, tmin, tmax, tmean, humidite, ETo, solar_radiation, wind_speed,
       soil_temp, soil_moisture,
       CASE WHEN es - es * humidite / 100 < 0 THEN 0.0 ELSE es - es * humidite / 100 END AS VPD,
       CASE WHEN ra_raw < 0 THEN 0.0 ELSE ra_raw END AS Ra
FROM r
"""

SITE_ATTRIBUTES_SQL = """
SELECT site_id, date, s.soil_temp, s.soil_moisture, s.soil_ph, s.soil_ec, s.nitrogen, s.phosphorus, s.potassium,
       s.soil_type, c.categorie, c.crop_name, c.Kc, c.root_depth_cm, c.growth_stage,
       i.days_since_irrigation, i.last_irrigation_volume_mm, i.irrigation_method
FROM soil_survey s
FULL OUTER JOIN crop_plantings c USING (site_id, date)
FULL OUTER JOIN irrigation_log i USING (site_id, date)
"""

TRAINING_ROWS_SQL = """
SELECT site_id, date, tmean, tmin, tmax, humidite, Ra, ETo, VPD, soil_temp, soil_moisture, categorie,
       pump_status, irrigation_volume
FROM labelled_days
"""


def _ra(lat: str, date: str) -> str:
    """Extraterrestrial radiation (FAO-56) as one DuckDB expression, null-keeping, floored at 0."""
    phi = f"radians({lat})"
    ang = f"(2 * pi() * dayofyear({date}) / 365.0)"
    delta = f"(0.409 * sin({ang} - 1.39))"
    dr = f"(1 + 0.033 * cos({ang}))"
    arg = f"(-tan({phi}) * tan({delta}))"
    omega = f"acos(CASE WHEN {arg} > 1 THEN 1.0 WHEN {arg} < -1 THEN -1.0 ELSE {arg} END)"
    raw = (f"((1440.0 / pi()) * 0.082 * {dr} * ({omega} * sin({phi}) * sin({delta}) "
           f"+ cos({phi}) * cos({delta}) * sin({omega})))")
    return f"CASE WHEN {raw} < 0 THEN 0.0 ELSE {raw} END"


def _eto(tmin: str, tmax: str, tmean: str, ra: str) -> str:
    raw = (f"(0.0023 * ({tmean} + 17.8) * sqrt(CASE WHEN {tmax} - {tmin} < 0 THEN 0.0 ELSE {tmax} - {tmin} END)"
           f" * {ra})")
    return f"CASE WHEN {raw} < 0 THEN 0.0 ELSE {raw} END"


def _vpd(t: str, rh: str) -> str:
    es = f"(0.6108 * exp(17.27 * {t} / ({t} + 237.3)))"
    return f"CASE WHEN {es} - {es} * {rh} / 100 < 0 THEN 0.0 ELSE {es} - {es} * {rh} / 100 END"


_PARAMS = {"T2M": "tmean", "T2M_MIN": "tmin", "T2M_MAX": "tmax", "RH2M": "humidite", "TS": "soil_temp",
           "GWETROOT": "soil_moisture"}
_SAT_MEASURES = ["tmean", "tmin", "tmax", "humidite", "soil_temp", "soil_moisture"]
_FILLED = _SAT_MEASURES + ["Ra", "ETo", "VPD"]

# Satellite days from landed payloads: accepted payloads only, the newest fetch's value per site,
# day and parameter (fill values and non-numbers absent), Ra, ETo and VPD from the row's values.
_SATELLITE_DAYS_CTE = f"""
payloads AS (
  SELECT DISTINCT ON (fetch_id) * FROM weather_payloads
), docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM payloads
), accepted AS (
  SELECT fetch_id, site_id, lat, fetched_at, doc,
         coalesce(CAST(json_extract(doc, '$.header.fill_value') AS DOUBLE), -999.0) AS fill
  FROM docs WHERE doc IS NOT NULL AND json_type(doc, '$.properties.parameter') = 'OBJECT'
), params AS (
  SELECT a.fetch_id, a.site_id, a.lat, a.fetched_at, a.fill, k.key AS name, k.value AS days
  FROM accepted a, json_each(a.doc, '$.properties.parameter') k
), per_day AS (
  SELECT p.fetch_id, p.site_id, p.lat, p.fetched_at,
         CASE p.name {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in _PARAMS.items())} END AS col,
         CAST(try_strptime(d.key, '%Y%m%d') AS DATE) AS date,
         CASE WHEN json_type(d.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   AND CAST(d.value AS DOUBLE) <> p.fill THEN CAST(d.value AS DOUBLE) END AS value
  FROM params p, json_each(p.days) d
  WHERE p.name IN ({', '.join(f"'{k}'" for k in _PARAMS)})
), sat_values AS (
  SELECT * FROM per_day WHERE date IS NOT NULL
), winners AS (
  SELECT site_id, date, col, arg_max(value, (fetched_at, fetch_id)) AS value
  FROM sat_values WHERE value IS NOT NULL GROUP BY site_id, date, col
), sat_lat AS (
  SELECT site_id, arg_max(lat, (fetched_at, fetch_id)) AS lat FROM sat_values GROUP BY site_id
), sat_raw AS (
  SELECT d.site_id, d.date, l.lat,
         {', '.join(f"max(CASE WHEN w.col = '{c}' THEN w.value END) AS {c}" for c in _SAT_MEASURES)}
  FROM (SELECT DISTINCT site_id, date FROM sat_values) d
  JOIN sat_lat l USING (site_id)
  LEFT JOIN winners w ON w.site_id = d.site_id AND w.date = d.date
  GROUP BY d.site_id, d.date, l.lat
), sat_ra AS (
  SELECT *, {_ra('lat', 'date')} AS Ra FROM sat_raw
), sat_days AS (
  SELECT site_id, date, lat, {', '.join(_SAT_MEASURES)}, Ra, {_eto('tmin', 'tmax', 'tmean', 'Ra')} AS ETo,
         {_vpd('tmean', 'humidite')} AS VPD
  FROM sat_ra
)"""


def _fill(c: str) -> str:
    return (f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value({c} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY date "
            f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}")


_SATELLITE_FILLED_CTE = _SATELLITE_DAYS_CTE + f""", sat_filled AS (
  SELECT site_id, date, lat, {', '.join(_fill(c) for c in _FILLED)} FROM sat_days
)"""

_COLUMNS = "site_id, date, lat, tmean, tmin, tmax, humidite, soil_temp, soil_moisture, Ra, ETo, VPD"

SATELLITE_DAILY_SQL = f"WITH {_SATELLITE_FILLED_CTE}\nSELECT {_COLUMNS} FROM sat_filled"

SATELLITE_UPSERTED_SQL = f"WITH {_SATELLITE_DAYS_CTE}\nSELECT {_COLUMNS} FROM sat_days"

_STATION_CTE = f"""
station_prepared AS (
  SELECT site_id, date, station_id, lat,
         {_clip('tmin', -5.0, 30.0)} AS tmin, {_clip('tmax', 10.0, 45.0)} AS tmax,
         {_clip('tmean', 0.0, 40.0)} AS tmean, {_clip('humidite', 20.0, 100.0)} AS humidite,
         {_clip('ETo', 0.5, 12.0)} AS ETo, {_clip('solar_radiation', 5.0, 45.0)} AS solar_radiation,
         {_clip('wind_speed', 0.0, 10.0)} AS wind_speed, {_clip('soil_temp', 0.0, 40.0)} AS soil_temp,
         {_clip('soil_moisture', 10.0, 50.0)} AS soil_moisture
  FROM station_daily
), station_days AS (
  SELECT *, {_vpd('tmean', 'humidite')} AS VPD, {_ra('lat', 'date')} AS Ra FROM station_prepared
)"""

_FUSED_CTE = _SATELLITE_FILLED_CTE + ", " + _STATION_CTE.strip() + """, fused AS (
  SELECT site_id, date, coalesce(a.lat, c.lat) AS lat, coalesce(a.tmean, c.tmean) AS tmean,
         coalesce(a.tmin, c.tmin) AS tmin, coalesce(a.tmax, c.tmax) AS tmax,
         coalesce(a.humidite, c.humidite) AS humidite, coalesce(a.soil_temp, b.soil_temp, c.soil_temp) AS soil_temp,
         coalesce(a.soil_moisture, b.soil_moisture, c.soil_moisture) AS soil_moisture,
         coalesce(a.Ra, c.Ra) AS Ra, coalesce(a.ETo, c.ETo) AS ETo, coalesce(a.VPD, c.VPD) AS VPD,
         b.soil_ph, b.soil_ec, b.nitrogen, b.phosphorus, b.potassium, b.soil_type,
         c.station_id, c.solar_radiation, c.wind_speed
  FROM sat_filled a FULL JOIN soil_survey b USING (site_id, date) FULL JOIN station_days c USING (site_id, date)
)"""

SOURCE_FUSION_SQL = f"WITH {_FUSED_CTE}\nSELECT * FROM fused"

FRACTION_RESCALE_SQL = f"""WITH {_FUSED_CTE}, mx AS (
  SELECT site_id, max(soil_moisture) AS m FROM fused GROUP BY site_id
)
SELECT f.site_id, f.date,
       CASE WHEN coalesce(mx.m < 10, false) THEN f.soil_moisture * 100.0 ELSE f.soil_moisture END AS soil_moisture,
       coalesce(mx.m < 10, false) AS rescaled
FROM fused f JOIN mx USING (site_id)
"""

STATION_SATELLITE_GAP_SQL = f"""WITH {_SATELLITE_DAYS_CTE}, st AS (
  SELECT site_id, date, avg(tmean) AS tmean, avg(tmin) AS tmin, avg(tmax) AS tmax, avg(humidite) AS humidite
  FROM station_daily GROUP BY site_id, date
)
SELECT site_id, date, st.tmean - s.tmean AS tmean_gap, st.tmin - s.tmin AS tmin_gap, st.tmax - s.tmax AS tmax_gap,
       st.humidite - s.humidite AS humidite_gap,
       coalesce(abs(st.tmean - s.tmean) > 3.0 OR abs(st.humidite - s.humidite) > 20.0, false) AS disagree
FROM sat_days s JOIN st USING (site_id, date)
"""


_STATION_BOUNDS = [("tmin", -5.0, 30.0), ("tmax", 10.0, 45.0), ("tmean", 0.0, 40.0), ("humidite", 20.0, 100.0),
                   ("ETo", 0.5, 12.0), ("solar_radiation", 5.0, 45.0), ("wind_speed", 0.0, 10.0),
                   ("soil_temp", 0.0, 40.0), ("soil_moisture", 10.0, 50.0)]

STATION_QUALITY_SQL = f"""
WITH d AS (
  SELECT station_id, site_id, date,
         max(CASE WHEN {' OR '.join(f'{c} < {lo} OR {c} > {hi}' for c, lo, hi in _STATION_BOUNDS)}
                  THEN 1 ELSE 0 END) AS clipped,
         max(CASE WHEN {' OR '.join(f'{c} IS NULL' for c, _, _ in _STATION_BOUNDS)} THEN 1 ELSE 0 END) AS missing,
         count(DISTINCT ({', '.join(c for c, _, _ in _STATION_BOUNDS)})) AS versions
  FROM station_daily GROUP BY station_id, site_id, date
)
SELECT station_id, count(*) AS days, CAST(sum(clipped) AS BIGINT) AS clipped_days,
       CAST(count_if(versions > 1) AS BIGINT) AS conflicting_days, CAST(sum(missing) AS BIGINT) AS missing_days,
       sum(clipped) / count(*) AS clipped_share, count_if(versions > 1) / count(*) AS conflicting_share,
       sum(missing) / count(*) AS missing_share
FROM d GROUP BY station_id
"""
