"""DuckDB reference queries for the plans in `signals`. Iterative plans are verified in Python."""

from gaugelake.plans.shared_sql import TICKETS_CTE, USABLE_READINGS_CTE, utc_period


def _correlation_sql(left_col: str, right_col: str) -> str:
    return f"""CASE WHEN min({left_col}) < max({left_col}) AND min({right_col}) < max({right_col})
        THEN corr({left_col}, {right_col}) END"""


SIGNAL_ROLLUPS = f"""
WITH {USABLE_READINGS_CTE}
SELECT device_id, signal, grain, {utc_period("grain", "event_time")} AS period_start,
    count(*) AS reading_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, max(value) AS max_value
FROM signal_values, (SELECT unnest(['hour', 'day']) AS grain) GROUP BY ALL
"""

MINUTE_GAP_FILL = f"""
WITH {USABLE_READINGS_CTE},
minutes AS (
    SELECT device_id, window_start, count(*) AS reading_count, avg(temperature_c) AS temp_mean,
        avg(vibration_mm_s) AS vib_mean, avg(pressure_psi) AS pressure_mean,
        lead(window_start) OVER (PARTITION BY device_id ORDER BY window_start) AS next_start
    FROM usable GROUP BY device_id, window_start),
gaps AS (
    SELECT a, b, (epoch(b.window_start) - epoch(a.window_start)) / 60 AS stride
    FROM minutes a JOIN minutes b ON a.device_id = b.device_id AND a.next_start = b.window_start)
SELECT * EXCLUDE (next_start), false AS is_filled FROM minutes
UNION ALL
SELECT a.device_id, a.window_start + to_minutes(step), 0,
    a.temp_mean + (b.temp_mean - a.temp_mean) * step / stride,
    a.vib_mean + (b.vib_mean - a.vib_mean) * step / stride,
    a.pressure_mean + (b.pressure_mean - a.pressure_mean) * step / stride, true
FROM gaps JOIN range(1, 6) steps(step) ON step < stride AND stride <= 6
"""

SIGNAL_CHART_DOWNSAMPLE = f"""
WITH {USABLE_READINGS_CTE}
SELECT device_id, signal, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start,
    first(value ORDER BY event_time) AS open_value, last(value ORDER BY event_time) AS close_value,
    min(value) AS min_value, first(event_time ORDER BY value, event_time) AS min_time,
    max(value) AS max_value, first(event_time ORDER BY value DESC, event_time) AS max_time
FROM signal_values GROUP BY ALL
"""

SIGNAL_CORRELATION = f"""
WITH {USABLE_READINGS_CTE}
SELECT device_id, event_date, count(*) AS reading_count,
    {_correlation_sql("temperature_c", "vibration_mm_s")} AS temp_vib_corr,
    {_correlation_sql("temperature_c", "pressure_psi")} AS temp_pressure_corr,
    {_correlation_sql("vibration_mm_s", "pressure_psi")} AS vib_pressure_corr
FROM usable GROUP BY device_id, event_date
"""

ROBUST_OUTLIERS = f"""
WITH {USABLE_READINGS_CTE},
centred AS (
    SELECT *, median(value) OVER (PARTITION BY device_id, event_date, signal) AS median_value
    FROM signal_values),
scaled AS (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY device_id, event_date, signal) AS mad
    FROM centred)
SELECT device_id, event_time, signal, value AS reading_value, median_value, mad,
    (value - median_value) / (1.4826 * mad) AS robust_z
FROM scaled WHERE mad > 0 AND abs(robust_z) > 3
"""

STUCK_SENSOR_RUNS = f"""
WITH {USABLE_READINGS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, signal ORDER BY event_time)
        - row_number() OVER (PARTITION BY device_id, signal, value ORDER BY event_time) AS island
    FROM signal_values)
SELECT device_id, signal, min(event_time) AS run_start, max(event_time) AS run_end,
    count(*) AS reading_count, value AS stuck_value
FROM islands GROUP BY device_id, signal, value, island HAVING count(*) >= 10
"""

BASELINE_DRIFT = f"""
WITH {USABLE_READINGS_CTE},
pooled AS (
    SELECT device_id, signal, event_date + age AS event_date, value, age
    FROM signal_values, (SELECT unnest([0, 1]) AS age)),
shares AS (
    SELECT device_id, signal, event_date,
        count(*) FILTER (age = 0) OVER both_days AS reading_count,
        count(*) FILTER (age = 1) OVER both_days AS previous_count,
        count(*) FILTER (age = 0) OVER (both_days ORDER BY value) AS below_today,
        count(*) FILTER (age = 1) OVER (both_days ORDER BY value) AS below_before
    FROM pooled WINDOW both_days AS (PARTITION BY device_id, signal, event_date))
SELECT device_id, signal, event_date, reading_count, previous_count,
    max(abs(below_today / reading_count - below_before / previous_count)) AS ks_distance
FROM shares WHERE reading_count > 0 AND previous_count > 0 GROUP BY ALL
"""

LINE_PEER_DEVIATION = f"""
WITH {USABLE_READINGS_CTE},
excess AS (
    SELECT device_id, window_start, line_id, avg(temperature_c) - max(usual) AS own_excess
    FROM (SELECT *, avg(temperature_c) OVER (PARTITION BY device_id) AS usual FROM usable)
    JOIN devices USING (device_id) GROUP BY ALL)
SELECT own.device_id, own.window_start, own.line_id, own.own_excess, count(*) AS peer_count,
    avg(peer.own_excess) AS peer_excess, own.own_excess - avg(peer.own_excess) > 5 AS runs_hot
FROM excess own JOIN excess peer USING (line_id, window_start)
WHERE own.device_id <> peer.device_id GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

DEGRADATION_TREND = f"""
WITH {USABLE_READINGS_CTE},
aged AS (
    SELECT device_id, vibration_mm_s AS y,
        (epoch_us(event_time) - max(epoch_us(event_time)) OVER (PARTITION BY device_id)) / 86400e6 AS x
    FROM usable),
fits AS (
    SELECT device_id, count(*) AS reading_count,
        CASE WHEN min(y) < max(y) THEN regr_slope(y, x) ELSE 0 END AS slope_per_day,
        regr_intercept(y, x) AS fitted_latest
    FROM aged GROUP BY device_id HAVING count(*) >= 2)
SELECT fits.*, CASE
    WHEN vib_limit_mm_s IS NULL OR NOT isfinite(vib_limit_mm_s) THEN NULL
    WHEN fitted_latest >= vib_limit_mm_s THEN 0
    WHEN slope_per_day > 0 THEN (vib_limit_mm_s - fitted_latest) / slope_per_day END AS days_to_limit
FROM fits LEFT JOIN devices USING (device_id)
"""

INCIDENT_SIGNAL_SHIFT = f"""
WITH {USABLE_READINGS_CTE}, {TICKETS_CTE},
matched AS (
    SELECT incident_id, tickets.device_id, temperature_c, vibration_mm_s, pressure_psi,
        coalesce(nullif(lower(trim(fault_type, ' ')), ''), 'unknown') AS fault,
        event_time >= started_at AS began
    FROM tickets LEFT JOIN usable ON usable.device_id = tickets.device_id
        AND event_time BETWEEN started_at - INTERVAL 10 MINUTE AND ended_at)
SELECT incident_id, device_id, fault AS fault_type,
    count(*) FILTER (NOT began) AS before_count, count(*) FILTER (began) AS during_count,
    avg(temperature_c) FILTER (NOT began) AS temp_before, avg(temperature_c) FILTER (began) AS temp_during,
    avg(vibration_mm_s) FILTER (NOT began) AS vib_before, avg(vibration_mm_s) FILTER (began) AS vib_during,
    avg(pressure_psi) FILTER (NOT began) AS pressure_before,
    avg(pressure_psi) FILTER (began) AS pressure_during
FROM matched GROUP BY ALL
"""

DEVICE_RELIABILITY = f"""
WITH {TICKETS_CTE},
spans AS (
    SELECT device_id, epoch_us(started_at) AS start, isinf(ended_at) AS is_open,
        epoch_us(least(ended_at, max(if(isinf(ended_at), started_at, ended_at)) OVER ())) AS stop
    FROM tickets),
openings AS (
    SELECT DISTINCT device_id, start FROM spans own WHERE NOT EXISTS (
        FROM spans WHERE device_id = own.device_id AND start < own.start AND stop >= own.start)),
outages AS (
    SELECT device_id, openings.start, max(stop) AS stop, count(*) AS filed, count(*) FILTER (is_open) AS open
    FROM spans ASOF JOIN openings USING (device_id, start) GROUP BY ALL),
gaps AS (SELECT *, start - lag(stop) OVER (PARTITION BY device_id ORDER BY start) AS gap FROM outages)
SELECT device_id, sum(filed)::BIGINT AS tickets, sum(open)::BIGINT AS open_tickets, count(*) AS outages,
    sum(stop - start) / 1e6 AS downtime_seconds, avg(stop - start) / 1e6 AS mean_seconds_to_repair,
    avg(gap) / 1e6 AS mean_seconds_between
FROM gaps GROUP BY device_id
"""

SUSTAINED_LIMIT_BREACHES = f"""
WITH {USABLE_READINGS_CTE}, {TICKETS_CTE},
above AS (
    SELECT device_id, signal, window_start
    FROM signal_values JOIN devices USING (device_id)
    GROUP BY device_id, signal, window_start
    HAVING bool_and(value > CASE signal
        WHEN 'temperature_c' THEN temp_limit_c WHEN 'vibration_mm_s' THEN vib_limit_mm_s END)),
chains AS (
    SELECT *, epoch(window_start) / 60
        - row_number() OVER (PARTITION BY device_id, signal ORDER BY window_start) AS chain
    FROM above),
stretches AS (
    SELECT device_id, signal, min(window_start) AS breach_start,
        max(window_start) + INTERVAL 1 MINUTE AS breach_end, count(*) AS breach_minutes
    FROM chains GROUP BY device_id, signal, chain HAVING count(*) >= 2)
SELECT *, EXISTS (
    FROM tickets WHERE tickets.device_id = stretches.device_id
        AND started_at < breach_end AND ended_at >= breach_start) AS is_filed
FROM stretches
"""
