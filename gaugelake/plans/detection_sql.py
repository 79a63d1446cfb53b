"""DuckDB reference queries for the plans in `detection`."""

from gaugelake.plans.shared_sql import (
    PARSED_BRONZE,
    THRESHOLDS,
    TICKETS_CTE,
    USABLE_READINGS_CTE,
    minute,
    severity,
)


def _build_scored_cte(window_spec: str, min_count: int = 2) -> str:
    """Build the `scored` CTE: temperature and vibration z-scores of usable readings over `window_spec`."""
    temp_z, vib_z = (
        f"""CASE WHEN count(*) OVER baseline >= {min_count}
                AND min({signal}) OVER baseline < max({signal}) OVER baseline
            THEN ({signal} - avg({signal}) OVER baseline) / stddev_samp({signal}) OVER baseline END"""
        for signal in ("temperature_c", "vibration_mm_s")
    )
    return f"""
    scored AS (
        SELECT *, coalesce(greatest(abs(temp_z), abs(vib_z)), 0) AS peak FROM (
            SELECT device_id, event_time, injected_anomaly, {temp_z} AS temp_z,
                {vib_z} AS vib_z, count(*) OVER baseline AS baseline_count
            FROM usable WINDOW baseline AS ({window_spec})))"""


def _alert_columns(threshold: str) -> str:
    severity_expr = severity(f"abs(temp_z) > {threshold}", f"abs(vib_z) > {threshold}")
    return f"device_id, event_time, temp_z, vib_z, {severity_expr} AS alert_severity"


def _confusion_columns(predicted: str, label_col: str) -> str:
    return f"""count(*) FILTER ({predicted} AND {label_col}) AS true_positives,
        count(*) FILTER ({predicted} AND NOT {label_col}) AS false_positives,
        count(*) FILTER (NOT {predicted} AND {label_col}) AS false_negatives,
        count(*) FILTER (NOT {predicted} AND NOT {label_col}) AS true_negatives"""


_MINUTE_SCORES_CTE = _build_scored_cte("PARTITION BY device_id, window_start")
_ROLLING_SCORES_CTE = _build_scored_cte(
    "PARTITION BY device_id ORDER BY epoch_us(event_time) RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING",
    min_count=10,
)

READING_ZSCORE = f"WITH {USABLE_READINGS_CTE}, {_MINUTE_SCORES_CTE} SELECT {_alert_columns('3')} FROM scored WHERE peak > 3"

ROLLING_ZSCORE = f"""
WITH {USABLE_READINGS_CTE}, {_ROLLING_SCORES_CTE}
SELECT {_alert_columns("3")}, baseline_count FROM scored WHERE peak > 3
"""

TUNED_THRESHOLD_ALERTS = f"""
WITH {USABLE_READINGS_CTE}, {_MINUTE_SCORES_CTE},
tuned AS (
    SELECT scored.*, change_id,
        CASE WHEN change.z_threshold > 0 AND NOT isnan(change.z_threshold)
            THEN change.z_threshold ELSE 3 END AS z_threshold
    FROM scored LEFT JOIN threshold_changes change
        ON change.device_id = scored.device_id AND valid_from <= event_time
    QUALIFY row_number() OVER (
        PARTITION BY scored.device_id, event_time ORDER BY valid_from DESC, change_id DESC) = 1)
SELECT {_alert_columns("z_threshold")}, z_threshold, change_id FROM tuned WHERE peak > z_threshold
"""

THRESHOLD_SWEEP = f"""
WITH {PARSED_BRONZE},
usable AS (
    SELECT *, {minute("event_time")} AS window_start FROM winners
    WHERE isfinite(temperature_c) AND isfinite(vibration_mm_s) AND isfinite(pressure_psi)),
{_MINUTE_SCORES_CTE}
SELECT z_threshold, {_confusion_columns("peak > z_threshold", "injected_anomaly")},
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM {THRESHOLDS} LEFT JOIN scored ON true GROUP BY z_threshold
"""

DEVICE_THRESHOLD_TUNING = f"""
WITH {USABLE_READINGS_CTE}, {_MINUTE_SCORES_CTE},
trials AS (
    SELECT device_id, z_threshold, {_confusion_columns("peak > z_threshold", "injected_anomaly")}
    FROM scored, {THRESHOLDS} GROUP BY ALL HAVING bool_or(injected_anomaly))
SELECT * EXCLUDE (true_negatives),
    2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1
FROM trials QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY f1 DESC, z_threshold DESC) = 1
"""

INCIDENT_BACKTEST = f"""
WITH {USABLE_READINGS_CTE}, {_MINUTE_SCORES_CTE}, {TICKETS_CTE},
raised AS (SELECT * FROM scored JOIN {THRESHOLDS} ON peak > z_threshold),
covered AS (
    SELECT * FROM raised JOIN tickets USING (device_id) WHERE event_time BETWEEN started_at AND ended_at),
delays AS (
    SELECT z_threshold, incident_id, min(epoch_us(event_time) - epoch_us(started_at)) / 1e6 AS delay
    FROM covered GROUP BY ALL),
uncovered AS (SELECT * FROM raised ANTI JOIN covered USING (z_threshold, device_id, event_time))
SELECT z_threshold, (SELECT count(*) FROM tickets) AS incident_count,
    (SELECT count(*) FROM delays WHERE z_threshold = candidate.z_threshold) AS detected,
    (SELECT avg(delay) FROM delays WHERE z_threshold = candidate.z_threshold) AS mean_delay_seconds,
    (SELECT count(*) FROM raised WHERE z_threshold = candidate.z_threshold) AS alerts,
    (SELECT count(*) FROM uncovered WHERE z_threshold = candidate.z_threshold) AS false_alerts
FROM {THRESHOLDS} candidate
"""

DETECTION_RULE_COMPARISON = f"""
WITH {USABLE_READINGS_CTE},
measured AS (
    SELECT *, avg(value) OVER same AS mean, stddev_samp(value) OVER same AS spread,
        min(value) OVER same < max(value) OVER same AS varies,
        CASE signal WHEN 'temperature_c' THEN temp_limit_c ELSE vib_limit_mm_s END AS fixed
    FROM signal_values LEFT JOIN devices USING (device_id) WHERE signal <> 'pressure_psi'
    WINDOW same AS (PARTITION BY device_id, window_start, signal)),
minutes AS (
    SELECT bool_or(injected_anomaly) AS has_spike, bool_or(abs(mean) > 3 * spread) AS mean_ratio,
        bool_or(varies AND abs(value - mean) > 3 * spread) AS zscore, bool_or(value > fixed) AS fixed_limit
    FROM measured JOIN usable USING (device_id, event_time, window_start) GROUP BY device_id, window_start),
verdicts AS (
    SELECT rule_name, has_spike, coalesce(CASE rule_name WHEN 'mean_ratio' THEN mean_ratio
        WHEN 'zscore' THEN zscore ELSE fixed_limit END, false) AS fires
    FROM (SELECT unnest(['mean_ratio', 'zscore', 'fixed_limit']) AS rule_name) LEFT JOIN minutes ON true)
SELECT rule_name, {_confusion_columns("fires", "has_spike")} FROM verdicts GROUP BY rule_name
"""
