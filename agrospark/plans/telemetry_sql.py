"""Reference SQL (DuckDB dialect) stating what the telemetry batch jobs return."""

READING_CALIBRATION_SQL = """
WITH r AS (SELECT DISTINCT device_id, seq, ts, adc, soil_temp FROM sensor_readings)
SELECT device_id, seq, ts, 100.0 - CAST(adc AS DOUBLE) / 4095.0 * 100.0 AS moisture_pct,
       CASE WHEN soil_temp = -999 THEN NULL ELSE soil_temp END AS soil_temp,
       coalesce(soil_temp = -999, false) AS probe_fault
FROM r
"""

_CLASS = ("CASE WHEN value BETWEEN 0 AND 2 THEN 1 WHEN value BETWEEN 3 AND 5 THEN 2 "
          "WHEN value BETWEEN 6 AND 8 THEN 3 ELSE 0 END")

CROP_CODE_CLASS_SQL = f"""
WITH u AS (SELECT DISTINCT device_id, seq, ts, channel, value FROM app_updates)
SELECT device_id, seq, ts, value AS crop_code, {_CLASS} AS categorie
FROM u WHERE upper(trim(channel)) = 'V3'
"""

_ECHO = """
t AS (SELECT DISTINCT device_id, seq, ts, echo_us, cmd1, cmd2 FROM tank_readings),
d AS (SELECT *, CAST(echo_us AS DOUBLE) * 0.0343 / 2.0 AS dist FROM t),
s AS (
  SELECT *, CASE WHEN echo_us = 0 THEN 'timeout' WHEN dist < 2.0 OR dist > 400.0 THEN 'out_of_range' ELSE 'ok' END
            AS status
  FROM d
)"""

ECHO_STATUS_SQL = f"""
WITH {_ECHO}
SELECT device_id, seq, ts, CASE WHEN echo_us = 0 THEN NULL ELSE dist END AS distance_cm, status FROM s
"""

MOTOR_REPLAY_SQL = f"""
WITH {_ECHO}, m AS (
  SELECT *, cmd1 = 1 OR cmd2 = 1 AS cmd,
         CASE WHEN cmd1 = 1 OR cmd2 = 1 THEN NULL WHEN status = 'ok' AND dist > 7.5 THEN 1 ELSE 0 END AS own
  FROM s
)
SELECT device_id, seq, ts,
       coalesce(last_value(own IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS motor1,
       CASE WHEN cmd THEN 1 ELSE 0 END AS motor2
FROM m
"""

TANK_MOTOR_HOURS_SQL = f"""
WITH replay AS ({MOTOR_REPLAY_SQL}), p AS (
  SELECT *, lag(ts) OVER w AS since, coalesce(lag(motor1) OVER w, 0) AS was1, coalesce(lag(motor2) OVER w, 0) AS was2
  FROM replay WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)
), d AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', coalesce(since, ts)), date_trunc('day', ts), INTERVAL 1 DAY)) AS DATE)
            AS day
  FROM p
), t AS (
  SELECT *, (epoch_us(least(ts, day + INTERVAL 1 DAY)) - epoch_us(greatest(coalesce(since, ts), day::TIMESTAMP))) / 1e6 AS s
  FROM d
)
SELECT device_id, day, sum(s) AS observed_s, sum(s * was1) AS motor1_s, sum(s * was2) AS motor2_s,
       count(*) FILTER (motor1 = 1 AND was1 = 0 AND day = ts::DATE) AS motor1_starts,
       count(*) FILTER (motor2 = 1 AND was2 = 0 AND day = ts::DATE) AS motor2_starts
FROM t GROUP BY ALL
"""

_WEATHER = """
wr AS (SELECT DISTINCT device_id, ts, status, payload FROM weather_responses),
wp AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM wr WHERE status = 200),
used AS (
  SELECT device_id, ts, CAST(json_extract(j, '$.main.temp') AS DOUBLE) AS temp,
         CASE WHEN json_type(j, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(trunc(CAST(json_extract(j, '$.main.humidity') AS DOUBLE)) AS INTEGER) END AS humidity,
         json_extract_string(j, '$.weather[0].description') AS description
  FROM wp
  WHERE j IS NOT NULL AND json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
)"""

CURRENT_WEATHER_SQL = f"""
WITH {_WEATHER}
SELECT device_id, ts, temp, humidity, description FROM used
"""

READING_CONTEXT_SQL = f"""
WITH {_WEATHER}, readings AS (
  SELECT DISTINCT device_id, seq, ts FROM sensor_readings
), settings AS (
  SELECT DISTINCT device_id, seq, ts, upper(trim(channel)) AS ch, value FROM app_updates
), events AS (
  SELECT device_id, ts, 1 AS kind, seq, NULL::INTEGER AS cat, NULL::INTEGER AS surf, NULL::INTEGER AS sw,
         NULL::STRUCT(t DOUBLE, h INTEGER, d VARCHAR) AS w
  FROM readings
  UNION ALL
  SELECT device_id, ts, 0, seq, CASE WHEN ch = 'V3' THEN {_CLASS} END, CASE WHEN ch = 'V4' THEN value END,
         CASE WHEN ch = 'V7' THEN value END, NULL
  FROM settings WHERE ch IN ('V3', 'V4', 'V7') AND value IS NOT NULL
  UNION ALL
  SELECT device_id, ts, 0, NULL, NULL, NULL, NULL, {{'t': temp, 'h': humidity, 'd': description}} FROM used
), carried AS (
  SELECT *,
    last_value(cat IGNORE NULLS) OVER w AS c_cat, last_value(surf IGNORE NULLS) OVER w AS c_surf,
    last_value(sw IGNORE NULLS) OVER w AS c_sw, last_value(w IGNORE NULLS) OVER w AS c_w
  FROM events
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, kind, seq NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT device_id, seq, ts, coalesce(c_cat, 0) AS categorie, coalesce(c_surf, 0) AS surface_m2,
       coalesce(c_sw, 0) AS manual_switch, c_w.t AS weather_temp, c_w.h AS weather_humidity,
       c_w.d AS weather_description
FROM carried WHERE kind = 1
"""

CONTROLLER_SILENCE_SQL = """
WITH r AS (
  SELECT DISTINCT device_id, seq, ts, received_at FROM sensor_readings WHERE received_at <= ts + INTERVAL 1 HOUR
), g AS (
  SELECT device_id, ts, lag(ts) OVER (PARTITION BY device_id ORDER BY ts, seq) AS gap_start FROM r
)
SELECT device_id, gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(gap_start)) / 3.6e9 AS hours
FROM g WHERE (epoch_us(ts) - epoch_us(gap_start)) / 3.6e9 > 2.0
"""

# Streams: the final tables equal these statements over the whole landed tables.

FRESH_READINGS_SQL = """
WITH r AS (
  SELECT DISTINCT device_id, seq, ts, adc, soil_temp FROM sensor_readings WHERE received_at <= ts + INTERVAL 1 HOUR
)
SELECT device_id, seq, ts, 100.0 - CAST(adc AS DOUBLE) / 4095.0 * 100.0 AS moisture_pct,
       CASE WHEN soil_temp = -999 THEN NULL ELSE soil_temp END AS soil_temp,
       coalesce(soil_temp = -999, false) AS probe_fault
FROM r
"""

FRESH_MOTOR_STATES_SQL = """
WITH t AS (
  SELECT DISTINCT device_id, seq, ts, echo_us, cmd1, cmd2 FROM tank_readings WHERE received_at <= ts + INTERVAL 1 HOUR
), d AS (
  SELECT *, CAST(echo_us AS DOUBLE) * 0.0343 / 2.0 AS dist FROM t
), m AS (
  SELECT *, cmd1 = 1 OR cmd2 = 1 AS cmd,
         CASE WHEN cmd1 = 1 OR cmd2 = 1 THEN NULL
              WHEN echo_us <> 0 AND dist >= 2.0 AND dist <= 400.0 AND dist > 7.5 THEN 1 ELSE 0 END AS own
  FROM d
)
SELECT device_id, seq, ts,
       coalesce(last_value(own IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS motor1,
       CASE WHEN cmd THEN 1 ELSE 0 END AS motor2
FROM m
"""

CURRENT_SETTINGS_SQL = f"""
WITH u AS (
  SELECT DISTINCT device_id, seq, ts, upper(trim(channel)) AS ch, value FROM app_updates
), known AS (
  SELECT * FROM u WHERE ch IN ('V3', 'V4', 'V7') AND value IS NOT NULL
), win AS (
  SELECT device_id, ch, arg_max(value, (ts, seq)) AS value, max(ts) AS ts FROM known GROUP BY device_id, ch
), devices AS (
  SELECT DISTINCT device_id FROM app_updates
)
SELECT d.device_id,
       coalesce(max(CASE WHEN w.ch = 'V3' THEN CASE WHEN w.value BETWEEN 0 AND 2 THEN 1 WHEN w.value BETWEEN 3 AND 5 THEN 2
                                              WHEN w.value BETWEEN 6 AND 8 THEN 3 ELSE 0 END END), 0) AS categorie,
       coalesce(max(CASE WHEN w.ch = 'V4' THEN w.value END), 0) AS surface_m2,
       coalesce(max(CASE WHEN w.ch = 'V7' THEN w.value END), 0) AS manual_switch,
       max(w.ts) AS updated_at
FROM devices d LEFT JOIN win w USING (device_id)
GROUP BY d.device_id
"""

HOURLY_FEED_SQL = """
WITH r AS (
  SELECT DISTINCT device_id, seq, ts, adc, soil_temp FROM sensor_readings WHERE received_at <= ts + INTERVAL 1 HOUR
), c AS (
  SELECT device_id, seq, ts, date_trunc('hour', ts) AS window_start,
         100.0 - CAST(adc AS DOUBLE) / 4095.0 * 100.0 AS moisture_pct,
         CASE WHEN soil_temp = -999 THEN NULL ELSE soil_temp END AS soil_temp
  FROM r
)
SELECT device_id, window_start, count(*) AS readings, max(ts) AS last_ts,
       arg_max_null(moisture_pct, (ts, seq)) AS moisture_pct, arg_max_null(soil_temp, (ts, seq)) AS soil_temp
FROM c GROUP BY device_id, window_start
"""

HOURLY_FAULTS_SQL = """
WITH s AS (
  SELECT DISTINCT device_id, seq, ts FROM sensor_readings
  WHERE received_at <= ts + INTERVAL 1 HOUR AND soil_temp = -999
), w AS (
  SELECT DISTINCT device_id, ts, status, payload FROM weather_responses WHERE received_at <= ts + INTERVAL 1 HOUR
), wk AS (
  SELECT device_id, ts,
         CASE WHEN status = -1 THEN 'wifi' WHEN status <> 200 THEN 'http'
              WHEN NOT coalesce(json_valid(payload), false) THEN 'json'
              WHEN json_type(CAST(payload AS JSON), '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN NULL
              ELSE 'json' END AS kind
  FROM w
), t AS (
  SELECT DISTINCT device_id, seq, ts, echo_us FROM tank_readings WHERE received_at <= ts + INTERVAL 1 HOUR
), tk AS (
  SELECT device_id, ts,
         CASE WHEN echo_us = 0 THEN 'echo_timeout'
              WHEN CAST(echo_us AS DOUBLE) * 0.0343 / 2.0 < 2.0 OR CAST(echo_us AS DOUBLE) * 0.0343 / 2.0 > 400.0
                THEN 'echo_range' END AS kind
  FROM t
), f AS (
  SELECT device_id, ts, 'probe' AS kind FROM s
  UNION ALL SELECT device_id, ts, kind FROM wk WHERE kind IS NOT NULL
  UNION ALL SELECT device_id, ts, kind FROM tk WHERE kind IS NOT NULL
)
SELECT device_id, date_trunc('hour', ts) AS window_start, kind, count(*) AS faults
FROM f GROUP BY device_id, window_start, kind
"""


# Live decisions: fresh readings with the settings in force at their time, scored by the
# version-1 models through the tree walk; readings with invalid input get a reason instead.
_DECISION_ROWS = """
fresh AS (
  SELECT DISTINCT device_id, seq, ts, adc, soil_temp FROM sensor_readings WHERE received_at <= ts + INTERVAL 1 HOUR
), calibrated AS (
  SELECT device_id, seq, ts, 100.0 - CAST(adc AS DOUBLE) / 4095.0 * 100.0 AS moisture_pct,
         CASE WHEN soil_temp = -999 THEN NULL ELSE soil_temp END AS soil_temp,
         coalesce(soil_temp = -999, false) AS probe_fault
  FROM fresh
), settings AS (
  SELECT DISTINCT device_id, seq, ts, upper(trim(channel)) AS ch, value FROM app_updates
), events AS (
  SELECT device_id, ts, 1 AS kind, seq, moisture_pct, soil_temp, probe_fault,
         NULL::INTEGER AS cat, NULL::INTEGER AS surf, NULL::INTEGER AS sw
  FROM calibrated
  UNION ALL
  SELECT device_id, ts, 0, seq, NULL, NULL, NULL, CASE WHEN ch = 'V3' THEN """ + _CLASS + """ END,
         CASE WHEN ch = 'V4' THEN value END, CASE WHEN ch = 'V7' THEN value END
  FROM settings WHERE ch IN ('V3', 'V4', 'V7') AND value IS NOT NULL
), carried AS (
  SELECT *, last_value(cat IGNORE NULLS) OVER w AS c_cat, last_value(surf IGNORE NULLS) OVER w AS c_surf,
         last_value(sw IGNORE NULLS) OVER w AS c_sw
  FROM events
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, kind, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ctx_rows AS (
  SELECT row_number() OVER () AS rid, device_id AS site_id, ts AS date, device_id, seq, ts, moisture_pct,
         soil_temp, probe_fault, coalesce(c_cat, 0) AS categorie, coalesce(c_surf, 0) AS surface_m2,
         coalesce(c_sw, 0) AS manual_switch, 8.84 AS ETo, 0.59 AS VPD, moisture_pct AS soil_moisture,
         CASE WHEN probe_fault THEN 'probe_fault' WHEN moisture_pct IS NULL THEN 'no_moisture'
              WHEN soil_temp IS NULL THEN 'no_temperature' WHEN coalesce(c_cat, 0) = 0 THEN 'no_category' END
           AS reason
  FROM carried WHERE kind = 1
)"""


def _decision_cte() -> str:
    from agrospark.plans.models_sql import decisions_over
    return "WITH RECURSIVE " + _DECISION_ROWS.strip() + ", " + decisions_over("ctx_rows") + """, decisions AS (
  SELECT c.device_id, c.seq, c.ts, CASE WHEN c.reason IS NULL THEN s.pump_status_pred END AS pump_status,
         CASE WHEN c.reason IS NULL THEN s.confidence END AS confidence,
         CASE WHEN c.reason IS NULL THEN s.irrigation_volume_pred END AS irrigation_volume,
         c.manual_switch, c.reason, c.surface_m2
  FROM ctx_rows c JOIN scored s USING (rid)
)"""


LIVE_DECISIONS_SQL = _decision_cte() + """
SELECT device_id, seq, ts, pump_status, confidence, irrigation_volume, manual_switch, reason FROM decisions
"""

DAILY_WATER_USE_SQL = _decision_cte() + """, days AS (
  SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS decisions,
         CAST(count_if(pump_status = 1) AS BIGINT) AS on_count, avg(irrigation_volume) AS mean_mm
  FROM decisions WHERE pump_status IS NOT NULL GROUP BY device_id, day
), v4 AS (
  SELECT device_id, ts, seq, value FROM settings WHERE ch = 'V4' AND value IS NOT NULL
), surf AS (
  SELECT d.device_id, d.day, arg_max(v.value, (v.ts, v.seq)) AS s
  FROM days d LEFT JOIN v4 v ON v.device_id = d.device_id AND v.ts < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMPTZ)
  GROUP BY d.device_id, d.day
)
SELECT d.device_id, d.day, d.decisions, d.on_count, d.mean_mm, coalesce(s.s, 0) AS surface_m2,
       d.mean_mm * coalesce(s.s, 0) AS litres
FROM days d JOIN surf s USING (device_id, day)
"""

FLEET_DRIFT_SQL = _decision_cte() + """, live AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', ts) AS DATE)) AS DATE) AS week_start, count(*) AS n,
         avg(CAST(pump_status AS DOUBLE)) AS on_share, avg(irrigation_volume) AS mm
  FROM decisions WHERE pump_status IS NOT NULL GROUP BY week_start
), lab AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n,
         avg(CAST(pump_status AS DOUBLE)) AS on_share, avg(irrigation_volume) AS mm
  FROM labelled_days WHERE pump_status IN (0, 1) GROUP BY week_start
)
SELECT week_start, coalesce(live.n, 0) AS live_decisions, live.on_share AS live_on_share, live.mm AS live_mean_mm,
       coalesce(lab.n, 0) AS labelled_days, lab.on_share AS labelled_on_share, lab.mm AS labelled_mean_mm,
       live.on_share - lab.on_share AS on_share_gap
FROM live FULL JOIN lab USING (week_start)
"""
