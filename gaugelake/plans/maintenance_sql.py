"""DuckDB reference queries for the plans in `maintenance`."""

from gaugelake.plans.shared_sql import (
    ALERT_COLUMNS,
    READING_COLUMNS,
    PARSED_BRONZE,
    POSITION_COLUMNS,
    TOPIC_AS_BRONZE,
    flag_columns,
    gold,
    build_parsing_ctes,
    select_typed_fields,
)

BRONZE_FULL_REPROCESS = (
    f"WITH {PARSED_BRONZE} SELECT {ALERT_COLUMNS}, reading_count FROM {gold('winners')}"
)

REPLAY_FROM_OFFSETS = f"""
WITH starts AS (
    SELECT topic, kafka_partition, min(kafka_offset) AS start FROM bronze_messages
    WHERE kafka_timestamp + INTERVAL 10 MINUTE >= (SELECT max(kafka_timestamp) FROM bronze_messages)
    GROUP BY ALL),
replayed AS (
    SELECT * FROM bronze_messages JOIN starts USING (topic, kafka_partition) WHERE kafka_offset >= start),
{build_parsing_ctes("replayed")}
SELECT {READING_COLUMNS}, {POSITION_COLUMNS} FROM winners
"""

BRONZE_CATCH_UP = f"""
SELECT DISTINCT *, 'stored' AS origin FROM bronze_messages
UNION ALL
SELECT *, 'added' FROM {TOPIC_AS_BRONZE} ANTI JOIN bronze_messages USING ({POSITION_COLUMNS})
"""

SILVER_LATE_MERGE = f"""
WITH {PARSED_BRONZE}
SELECT DISTINCT *, 'stored' AS origin FROM sensor_readings
UNION ALL
SELECT {READING_COLUMNS}, 'added' FROM winners ANTI JOIN sensor_readings USING (device_id, event_time)
"""

GOLD_BACKFILL_MERGE = f"""
WITH once AS (SELECT DISTINCT * FROM sensor_readings),
computed AS (SELECT {ALERT_COLUMNS} FROM {gold("once")})
SELECT *, 'stored' AS origin FROM alert_history ANTI JOIN computed USING (device_id, window_start)
UNION ALL
SELECT *, 'replaced' FROM computed SEMI JOIN alert_history USING (device_id, window_start)
UNION ALL
SELECT *, 'added' FROM computed ANTI JOIN alert_history USING (device_id, window_start)
"""

GOLD_REFLAG = f"""
SELECT *, alert_severity <> previous_severity AS severity_changed FROM (
    SELECT window_start, window_end, device_id, temp_mean, temp_std, vib_mean, vib_std, {flag_columns()},
        alert_history.alert_severity AS previous_severity
    FROM alert_history)
"""

DEAD_LETTER_REDRIVE = f"""
WITH {PARSED_BRONZE},
rejected AS (
    SELECT DISTINCT {POSITION_COLUMNS}, TRY_CAST(raw_payload AS JSON) AS whole
    FROM parsed WHERE reject_reason IS NOT NULL),
lists AS (
    SELECT {POSITION_COLUMNS}, CASE json_type(whole) WHEN 'ARRAY' THEN whole -> '$[*]' ELSE [whole] END AS items
    FROM rejected),
elements AS (
    SELECT {POSITION_COLUMNS}, generate_subscripts(items, 1)::INTEGER - 1 AS element_index, unnest(items) AS body
    FROM lists),
objects AS (SELECT * FROM elements WHERE json_type(body) = 'OBJECT')
SELECT {POSITION_COLUMNS}, element_index, {READING_COLUMNS}
FROM ({select_typed_fields("objects", key="lower(name)", number="replace(text, ',', '.')")})
WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND temperature_c IS NOT NULL
    AND vibration_mm_s IS NOT NULL AND pressure_psi IS NOT NULL
"""
