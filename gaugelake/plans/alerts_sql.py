"""DuckDB reference queries for the plans in `alerts`."""

from gaugelake.plans.shared_sql import DEVICE_MINUTES_CTE, utc_date

_LATEST_WINDOW_ROWS = (
    "alert_history WHERE window_end = (SELECT max(window_end) FROM alert_history)"
)

_PAIR_CTES = """
    sited AS (
        SELECT device_id, window_start, lower(trim(devices.site, ' ')) AS site,
            count(*) OVER (PARTITION BY device_id) AS total
        FROM alert_minutes JOIN devices USING (device_id) WHERE trim(devices.site, ' ') <> ''),
    pairs AS (
        SELECT a.device_id AS device_a, b.device_id AS device_b, site, count(*) AS shared_minutes,
            count(*) / (max(a.total) + max(b.total) - count(*)) AS jaccard
        FROM sited a JOIN sited b USING (site, window_start)
        WHERE a.device_id < b.device_id GROUP BY 1, 2, 3 HAVING count(*) >= 3)"""

DASHBOARD_REFRESH = f"""
SELECT max(window_end) AS latest_window_end, count(DISTINCT device_id) AS devices_reporting,
    count(*) FILTER (alert_severity = 'critical') AS critical_alerts,
    count(*) FILTER (alert_severity = 'warning') AS warning_alerts, count(*) > 0 AS has_data
FROM {_LATEST_WINDOW_ROWS}
"""

DASHBOARD_DEVICE_STATUS = f"""
SELECT device_id, temp_mean, vib_mean, alert_severity,
    (dense_rank() OVER (ORDER BY alert_severity DESC))::INTEGER AS board_rank,
    CASE alert_severity WHEN 'critical' THEN 1 WHEN 'warning' THEN 2 ELSE 3 END AS urgency_rank
FROM {_LATEST_WINDOW_ROWS}
"""

DASHBOARD_ALERT_TIMELINE = """
SELECT window_end, device_id, alert_severity,
    CASE alert_severity WHEN 'critical' THEN 'red' WHEN 'warning' THEN 'orange'
        WHEN 'normal' THEN 'lightgray' END AS color
FROM alert_history
"""

ALERT_EPISODES = f"""
WITH {DEVICE_MINUTES_CTE},
breaks AS (
    SELECT *, window_start > lag(window_start) OVER (
        PARTITION BY device_id ORDER BY window_start) + INTERVAL 1 MINUTE AS after_break
    FROM alert_minutes),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY device_id ORDER BY window_start) AS episode
    FROM breaks)
SELECT device_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 MINUTE AS episode_end,
    count(*) AS alert_minutes, count(*) FILTER (alert_severity = 'critical') AS critical_minutes,
    min(alert_severity) AS peak_severity
FROM numbered GROUP BY device_id, episode
"""

SEVERITY_TRANSITIONS = f"""
WITH {DEVICE_MINUTES_CTE},
moves AS (
    SELECT a.device_id, a.alert_severity AS from_severity, b.alert_severity AS to_severity,
        count(*) AS transitions
    FROM device_minutes a JOIN device_minutes b
        ON a.device_id = b.device_id AND b.window_start = a.window_start + INTERVAL 1 MINUTE
    GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY device_id, from_severity) AS transition_share
FROM moves
"""

TOP_ALERTING_DEVICES = f"""
WITH {DEVICE_MINUTES_CTE},
days AS (
    SELECT {utc_date("window_start")} AS alert_date, device_id,
        count(*) FILTER (alert_severity = 'critical') AS critical_minutes,
        count(*) FILTER (alert_severity = 'warning') AS warning_minutes
    FROM alert_minutes GROUP BY ALL)
SELECT alert_date,
    (row_number() OVER (
        PARTITION BY alert_date ORDER BY critical_minutes DESC, warning_minutes DESC, device_id
    ))::INTEGER AS day_rank,
    device_id, critical_minutes, warning_minutes, site, equipment_type
FROM days LEFT JOIN devices USING (device_id) QUALIFY day_rank <= 10
"""

FLEET_HEALTH_ROLLUP = f"""
WITH {DEVICE_MINUTES_CTE},
labelled AS (
    SELECT {utc_date("window_start")} AS report_date, device_id, alert_severity,
        coalesce(nullif(lower(trim(site, ' ')), ''), 'unknown') AS plant,
        coalesce(nullif(lower(trim(equipment_type, ' ')), ''), 'unknown') AS kind
    FROM device_minutes LEFT JOIN devices USING (device_id))
SELECT report_date,
    CASE WHEN plant IS NULL THEN 'fleet' WHEN kind IS NULL THEN 'site' ELSE 'equipment' END AS rollup_level,
    coalesce(plant, 'all') AS site, coalesce(kind, 'all') AS equipment_type,
    count(DISTINCT device_id) AS devices_reporting, count(*) AS device_minutes,
    count(*) FILTER (alert_severity = 'warning') AS warning_minutes,
    count(*) FILTER (alert_severity = 'critical') AS critical_minutes,
    avg((alert_severity <> 'normal')::INTEGER) AS alert_share
FROM labelled GROUP BY report_date, ROLLUP (plant, kind)
"""

CO_ALERTING_PAIRS = f"WITH {DEVICE_MINUTES_CTE}, {_PAIR_CTES} SELECT * FROM pairs"

ALERT_STORM_GROUPS = f"""
WITH RECURSIVE {DEVICE_MINUTES_CTE}, {_PAIR_CTES},
links AS (
    SELECT site, device_a, device_b FROM pairs UNION ALL SELECT site, device_b, device_a FROM pairs),
reached(site, device_id, other) AS (
    SELECT site, device_a, device_a FROM links
    UNION
    SELECT reached.site, device_id, device_b FROM reached JOIN links ON other = device_a)
SELECT device_id, min(other) AS group_id, count(*) AS group_size, site FROM reached GROUP BY ALL
"""
