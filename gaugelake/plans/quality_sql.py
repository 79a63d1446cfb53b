"""DuckDB reference queries for the plans in `quality`."""

from gaugelake.plans.shared_sql import gold, minute, utc_date


def _matches_within_tolerance(name: str) -> str:
    actual = f"stored.{name}"
    expected = f"computed.{name}"
    return f"""({actual} IS NOT DISTINCT FROM {expected} OR coalesce(
        isfinite({expected}) AND abs({actual} - {expected}) <= 1e-9 * greatest(abs({expected}), 1), false))"""


def _build_reconciliation_query(readings: str, windows: str) -> str:
    stats_match = " AND ".join(
        map(_matches_within_tolerance, ["temp_mean", "temp_std", "vib_mean", "vib_std"])
    )
    flags_differ = " OR ".join(
        f"stored.{name} <> computed.{name}"
        for name in ("is_temp_anomaly", "is_vibration_anomaly")
    )
    return f"""(
    SELECT device_id, window_start, CASE
        WHEN stored_rows = 0 THEN 'missing' WHEN NOT is_backed THEN 'unbacked'
        WHEN is_repeated OR has_other_end OR has_other_statistics OR has_other_flags OR has_other_severity
            THEN 'stale'
        ELSE 'current' END AS verdict,
        is_repeated, has_other_end, has_other_statistics, has_other_flags, has_other_severity
    FROM (
        SELECT device_id, window_start, count(stored.window_end) AS stored_rows,
            count(computed.window_end) > 0 AS is_backed, count(stored.window_end) > 1 AS is_repeated,
            count(*) FILTER (stored.window_end <> computed.window_end) > 0 AS has_other_end,
            count(*) FILTER (
                stored.window_end IS NOT NULL AND computed.window_end IS NOT NULL AND NOT ({stats_match})
            ) > 0 AS has_other_statistics,
            count(*) FILTER ({flags_differ}) > 0 AS has_other_flags,
            count(*) FILTER (stored.alert_severity <> computed.alert_severity) > 0 AS has_other_severity
        FROM {gold(readings)} computed FULL JOIN {windows} stored USING (device_id, window_start)
        GROUP BY device_id, window_start))"""


SILVER_QUALITY_PROFILE = f"""
SELECT device_id, {utc_date("event_time")} AS event_date, count(*) AS stored_rows,
    count(DISTINCT event_time) AS readings,
    count(DISTINCT event_time) FILTER (
        NOT (isfinite(temperature_c) AND isfinite(vibration_mm_s) AND isfinite(pressure_psi))
    ) AS non_finite_readings,
    count(DISTINCT event_time) FILTER (
        least(temperature_c, vibration_mm_s, pressure_psi) < 0) AS negative_readings,
    count(DISTINCT event_time) FILTER (injected_anomaly IS NULL) AS unlabelled_readings,
    count(DISTINCT event_time) FILTER (event_time = date_trunc('second', event_time)) AS whole_second_readings
FROM sensor_readings GROUP BY ALL
"""

REGISTER_COVERAGE_AUDIT = """
WITH ids AS (SELECT device_id FROM sensor_readings UNION SELECT device_id FROM devices),
seen AS (
    SELECT device_id, device_id IN (SELECT device_id FROM devices) AS is_registered,
        count(event_time) AS stored_rows, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM ids LEFT JOIN sensor_readings USING (device_id) GROUP BY device_id)
SELECT device_id,
    CASE WHEN NOT is_registered THEN 'unregistered' WHEN stored_rows = 0 THEN 'never_sent'
        ELSE 'reporting' END AS status,
    (SELECT min(devices.device_id) FROM devices
        WHERE NOT is_registered AND trim(seen.device_id, ' ') <> ''
            AND lower(trim(devices.device_id, ' ')) = lower(trim(seen.device_id, ' '))) AS resembles,
    stored_rows, first_seen, last_seen
FROM seen
"""

DEVICE_AVAILABILITY = f"""
WITH minutes AS (
    SELECT DISTINCT device_id AS sender, line_id, {minute("event_time")} AS window_start
    FROM sensor_readings JOIN devices USING (device_id))
SELECT device_id, {utc_date("window_start")} AS event_date, line_id,
    count(DISTINCT window_start) AS line_minutes,
    count(*) FILTER (sender = device_id) AS reported_minutes,
    count(*) FILTER (sender = device_id) / count(DISTINCT window_start) AS availability
FROM devices JOIN minutes USING (line_id) GROUP BY ALL
"""

GOLD_STALENESS_AUDIT = f"""
WITH once AS (SELECT DISTINCT * FROM sensor_readings)
SELECT device_id, {utc_date("window_start")} AS window_date,
    count(*) FILTER (verdict = 'current') AS current_windows,
    count(*) FILTER (verdict = 'stale') AS stale_windows,
    count(*) FILTER (verdict = 'missing') AS missing_windows,
    count(*) FILTER (verdict = 'unbacked') AS unbacked_windows
FROM {_build_reconciliation_query("once", "alert_history")} GROUP BY ALL
"""

STORED_WINDOW_AUDIT = f"""
WITH covered AS (
    SELECT DISTINCT * FROM sensor_readings
    WHERE event_time >= (SELECT min(window_start) FROM stored_windows)
        AND event_time < (SELECT max(window_end) FROM stored_windows))
SELECT * FROM {_build_reconciliation_query("covered", "stored_windows")}
"""
