"""DuckDB reference queries for the plans in `audits`."""

from gaugelake.plans.shared_sql import (
    READING_COLUMNS,
    PARSED_BRONZE,
    POSITION_COLUMNS,
    decode_utf8,
    minute,
)


def _with_max_event_time(arrivals: str) -> str:
    """Return a subquery adding `clock`, the maximum event time in earlier 10-second arrival buckets."""
    return f"""(
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL 10 SECOND, kafka_timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS clock
    FROM {arrivals})"""


PAYLOAD_PARSE = f"WITH {PARSED_BRONZE} SELECT DISTINCT {POSITION_COLUMNS}, {READING_COLUMNS} FROM parsed"

INGEST_RECONCILIATION = f"""
WITH {PARSED_BRONZE}
SELECT topic, kafka_partition, {minute("kafka_timestamp")} AS arrival_minute,
    count(*) AS stored_rows,
    count(*) - count(DISTINCT kafka_offset) AS repeated_rows,
    count(DISTINCT kafka_offset) FILTER (reject_reason IS NOT NULL) AS rejected,
    count(DISTINCT kafka_offset) FILTER (reject_reason IS NULL AND won IS NULL) AS duplicates,
    count(DISTINCT kafka_offset) FILTER (won) AS accepted
FROM parsed LEFT JOIN (SELECT {POSITION_COLUMNS}, true AS won FROM winners) USING ({POSITION_COLUMNS})
GROUP BY ALL
"""

REJECT_REASON_COUNTS = f"""
WITH {PARSED_BRONZE},
sent AS (SELECT *, count(*) OVER (PARTITION BY device_key) AS total FROM (SELECT DISTINCT * FROM parsed))
SELECT device_key, reject_reason, count(*) AS rejected, count(*) / max(total) AS reject_share,
    min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM sent WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {PARSED_BRONZE},
members AS (
    SELECT {POSITION_COLUMNS}, device_key, kafka_timestamp, unnest(json_keys(body)) AS field_name,
        unnest(body -> '$.*') AS value, generate_subscripts(json_keys(body), 1) AS place
    FROM bodies),
last_members AS (
    SELECT * FROM members
    QUALIFY row_number() OVER (PARTITION BY {POSITION_COLUMNS}, field_name ORDER BY place DESC) = 1)
SELECT field_name,
    CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value)) END AS json_type,
    count(*) AS messages, count(DISTINCT device_key) AS senders,
    min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
    list_contains(string_split('{READING_COLUMNS}', ', '), field_name) AS is_declared
FROM last_members GROUP BY ALL
"""

DUPLICATE_DELIVERY_AUDIT = f"""
WITH {PARSED_BRONZE}
SELECT device_id, event_time, count(*) AS deliveries,
    count(DISTINCT (temperature_c, vibration_mm_s, pressure_psi)) AS versions,
    min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM valid GROUP BY ALL HAVING count(*) > 1
"""

OFFSET_GAP_AUDIT = f"""
SELECT topic, kafka_partition, kafka_offset + 1 AS first_missing,
    lead(kafka_offset) OVER in_order - 1 AS last_missing,
    lead(kafka_offset) OVER in_order - kafka_offset - 1 AS missing_count,
    kafka_timestamp AS before_timestamp, lead(kafka_timestamp) OVER in_order AS after_timestamp
FROM (SELECT DISTINCT {POSITION_COLUMNS}, kafka_timestamp FROM bronze_messages)
WINDOW in_order AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
"""

DEVICE_ORDER_AUDIT = f"""
WITH {PARSED_BRONZE},
setbacks AS (
    SELECT *, epoch_us(max(event_time) OVER (
        PARTITION BY device_id, topic, kafka_partition ORDER BY kafka_offset
    )) - epoch_us(event_time) AS setback
    FROM valid)
SELECT device_id, count(*) AS messages, count(DISTINCT (topic, kafka_partition)) AS partitions_used,
    count(*) FILTER (device_key IS DISTINCT FROM device_id) AS key_mismatches,
    count(*) FILTER (setback > 0) AS out_of_order, max(setback) / 1e6 AS max_setback_seconds
FROM setbacks GROUP BY ALL
"""

PARTITION_LOAD_PROFILE = f"""
WITH loads AS (
    SELECT topic, kafka_partition, count(*) AS messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
        count(*) - count(msg_key) AS keyless, count(DISTINCT msg_key) AS distinct_keys
    FROM topic_messages GROUP BY ALL),
busiest AS (
    SELECT topic, kafka_partition, msg_key, count(*) AS sent
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, kafka_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY sent DESC, msg_key) = 1)
SELECT loads.*, {decode_utf8("msg_key")} AS top_key, coalesce(sent, 0) AS top_key_messages,
    messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio
FROM loads LEFT JOIN busiest USING (topic, kafka_partition)
"""

APPROX_NOISY_SENDERS = f"""
SELECT {decode_utf8("msg_key")} AS device_key, count(*) AS estimated_messages,
    (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY device_key
QUALIFY estimated_messages > 0.02 * total_messages
"""

LATE_READING_AUDIT = f"""
WITH {PARSED_BRONZE}
SELECT {POSITION_COLUMNS}, device_id, event_time, kafka_timestamp, clock - INTERVAL 5 MINUTE AS watermark
FROM {_with_max_event_time("valid")} WHERE event_time <= watermark
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {PARSED_BRONZE},
trials AS (
    SELECT *, epoch_us(clock) - epoch_us(event_time) >= delay_seconds * 1000000 AS lost
    FROM (SELECT unnest([10, 30, 60, 120, 300, 600]) AS delay_seconds)
    LEFT JOIN {_with_max_event_time("winners")} ON true)
SELECT delay_seconds, count(device_id) AS readings, count(*) FILTER (lost) AS lost_readings,
    count(DISTINCT device_id) FILTER (lost) AS devices_affected,
    count(*) FILTER (lost AND injected_anomaly) AS lost_anomalies,
    lost_readings / nullif(readings, 0) AS lost_share
FROM trials GROUP BY delay_seconds
"""

ALERT_LATENCY_AUDIT = f"""
WITH {PARSED_BRONZE},
minutes AS (
    SELECT {minute("event_time")} + INTERVAL 1 MINUTE AS window_end,
        count(DISTINCT device_id) AS devices, min(kafka_timestamp) AS first_arrival
    FROM valid GROUP BY ALL)
SELECT window_end, devices, first_arrival, min(kafka_timestamp) AS closable_at,
    (epoch_us(closable_at) - epoch_us(first_arrival)) / 1e6 AS wait_seconds
FROM minutes LEFT JOIN valid ON event_time >= window_end + INTERVAL 5 MINUTE
GROUP BY window_end, devices, first_arrival
"""

DEVICE_CLOCK_SKEW = f"""
WITH {PARSED_BRONZE}
SELECT device_id, count(*) AS readings, min(lag) AS min_lag_seconds,
    median(lag) AS median_lag_seconds, max(lag) AS max_lag_seconds,
    CASE WHEN median(lag) < -5 THEN 'ahead' WHEN median(lag) > 5 THEN 'behind' ELSE 'ok' END AS clock_state
FROM (SELECT device_id, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS lag FROM winners)
GROUP BY device_id
"""

INGEST_BACKLOG_AUDIT = """
WITH stored AS (
    SELECT topic, kafka_partition, max(kafka_offset) AS last_stored_offset FROM bronze_messages GROUP BY ALL),
held AS (
    SELECT *, kafka_offset > coalesce(last_stored_offset, kafka_offset - 1) AS is_waiting
    FROM stored FULL JOIN topic_messages USING (topic, kafka_partition))
SELECT topic, kafka_partition, last_stored_offset,
    min(kafka_offset) AS first_held_offset, max(kafka_offset) AS last_held_offset,
    count(*) FILTER (is_waiting) AS waiting_messages,
    min(kafka_timestamp) FILTER (is_waiting) AS waiting_since,
    greatest(min(kafka_offset) - last_stored_offset - 1, 0) AS expired_offsets
FROM held GROUP BY topic, kafka_partition, last_stored_offset
"""
