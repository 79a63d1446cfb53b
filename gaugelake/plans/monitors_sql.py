"""DuckDB reference queries for the plans in `monitors`."""

from gaugelake.plans.shared_sql import (
    DEVICE_MINUTES_CTE,
    USABLE_READINGS_CTE,
    decode_utf8,
    severity,
)

SLIDING_BASELINE_STREAM = f"""
WITH {USABLE_READINGS_CTE},
covering AS (
    SELECT * REPLACE (window_start - to_minutes(age) AS window_start) FROM usable, range(5) ages(age))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, device_id, count(*) AS reading_count,
    avg(temperature_c) AS temp_mean, stddev_samp(temperature_c) AS temp_std,
    avg(vibration_mm_s) AS vib_mean, stddev_samp(vibration_mm_s) AS vib_std
FROM covering WHERE window_start + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM usable)
GROUP BY window_start, device_id
"""

READING_ALERTS_STREAM = f"""
WITH {USABLE_READINGS_CTE},
baselines AS (
    SELECT device_id, signal, window_start + INTERVAL 1 MINUTE AS next_start,
        avg(value) AS mean, stddev_samp(value) AS spread
    FROM signal_values GROUP BY ALL HAVING count(*) >= 10 AND min(value) < max(value)),
scored AS (
    SELECT own.device_id, event_time,
        max((value - mean) / spread) FILTER (own.signal = 'temperature_c') AS temp_z,
        max((value - mean) / spread) FILTER (own.signal = 'vibration_mm_s') AS vib_z
    FROM signal_values own JOIN baselines
        ON (own.device_id, own.signal, window_start) = (baselines.device_id, baselines.signal, next_start)
    GROUP BY ALL)
SELECT *, {severity("abs(temp_z) > 3", "abs(vib_z) > 3")} AS alert_severity
FROM scored WHERE abs(temp_z) > 3 OR abs(vib_z) > 3
"""

DEVICE_SESSIONS_STREAM = f"""
WITH {USABLE_READINGS_CTE},
pauses AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY device_id ORDER BY event_time) + INTERVAL 2 MINUTE AS after_pause
    FROM usable),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY device_id ORDER BY event_time) AS run
    FROM pauses)
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS reading_count, max(temperature_c) AS temp_max, max(vibration_mm_s) AS vib_max
FROM numbered GROUP BY device_id, run
HAVING session_end + INTERVAL 7 MINUTE <= (SELECT date_trunc('millisecond', max(event_time)) FROM usable)
"""

SILENT_DEVICE_STREAM = f"""
WITH signs AS (
    SELECT DISTINCT {decode_utf8("msg_key")} AS device_key, kafka_timestamp AS last_heard
    FROM topic_messages WHERE msg_key IS NOT NULL)
SELECT *, lead(last_heard) OVER (PARTITION BY device_key ORDER BY last_heard) AS resumed_at
FROM signs QUALIFY coalesce(resumed_at, max(last_heard) OVER ()) > last_heard + INTERVAL 60 SECOND
"""

DEVICE_STATE_UPSERT_STREAM = """
SELECT * EXCLUDE (injected_anomaly), min(event_time) OVER device AS first_seen,
    count(*) OVER device AS rows_seen
FROM sensor_readings WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (device ORDER BY event_time DESC) = 1
"""

ALERT_NOTIFICATIONS_STREAM = f"""
WITH RECURSIVE {DEVICE_MINUTES_CTE},
sent(device_id, window_start, alert_severity, reason) AS (
    SELECT device_id, min(window_start), arg_min(alert_severity, window_start), 'new'
    FROM alert_minutes GROUP BY device_id
    UNION ALL
    SELECT sent.device_id, min(later.window_start), arg_min(later.alert_severity, later.window_start),
        CASE WHEN min(later.window_start) >= sent.window_start + INTERVAL 10 MINUTE
            THEN 'new' ELSE 'escalation' END
    FROM sent JOIN alert_minutes later
        ON later.device_id = sent.device_id AND later.window_start > sent.window_start
    WHERE later.window_start >= sent.window_start + INTERVAL 10 MINUTE
        OR (later.alert_severity = 'critical' AND sent.alert_severity = 'warning')
    GROUP BY sent.device_id, sent.window_start)
SELECT * FROM sent
"""

LIMIT_BREACH_STREAM = f"""
WITH {USABLE_READINGS_CTE}
SELECT device_id, event_time, signal, value AS reading_value,
    CASE signal WHEN 'temperature_c' THEN temp_limit_c WHEN 'vibration_mm_s' THEN vib_limit_mm_s
    END AS limit_value, site
FROM signal_values JOIN devices USING (device_id) WHERE value > limit_value
"""

INCIDENT_READINGS_STREAM = """
SELECT DISTINCT incident_id, device_id, event_time,
    (epoch_us(event_time) - epoch_us(started_at)) / 1e6 AS seconds_from_start,
    temperature_c, vibration_mm_s, pressure_psi
FROM incidents JOIN sensor_readings USING (device_id) WHERE abs(seconds_from_start) <= 300
"""
