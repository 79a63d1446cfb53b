"""DuckDB reference queries for the plans in `layers`."""

from gaugelake.plans.shared_sql import (
    ALERT_COLUMNS,
    READING_COLUMNS,
    PARSED_BRONZE,
    PARSED_TOPIC,
    POSITION_COLUMNS,
    TOPIC_AS_BRONZE,
    gold,
    build_parsing_ctes,
)

SILVER_READINGS = f"WITH {PARSED_BRONZE} SELECT {READING_COLUMNS} FROM winners"

SILVER_CLEAN_STREAM = SILVER_READINGS

GOLD_ALERTS = f"""
SELECT {ALERT_COLUMNS}, reading_count, 3::DOUBLE AS z_threshold FROM {gold("sensor_readings")}
"""

BRONZE_INGEST_STREAM = f"SELECT * FROM {TOPIC_AS_BRONZE}"

GOLD_ALERTS_STREAM = (
    f"SELECT {ALERT_COLUMNS} FROM {gold('sensor_readings')} WHERE is_closed"
)

FUSED_ALERTS_STREAM = f"WITH {PARSED_BRONZE} SELECT {ALERT_COLUMNS} FROM {gold('winners')} WHERE is_closed"

MEDALLION_END_TO_END = (
    f"WITH {PARSED_TOPIC} SELECT {ALERT_COLUMNS} FROM {gold('winners')} WHERE is_closed"
)

DEAD_LETTER_STREAM = f"""
WITH {PARSED_BRONZE}
SELECT device_key, raw_payload, {POSITION_COLUMNS}, kafka_timestamp, reject_reason
FROM parsed WHERE reject_reason IS NOT NULL
"""

GOLD_LIVE_UPSERT_STREAM = (
    f"SELECT {ALERT_COLUMNS}, reading_count, is_closed FROM {gold('sensor_readings')}"
)

MEDALLION_RESTART_RECOVERY = f"""
WITH {PARSED_TOPIC},
halves AS (
    SELECT *, 2 * epoch_us(kafka_timestamp) <= (
        SELECT epoch_us(min(kafka_timestamp)) + epoch_us(max(kafka_timestamp)) FROM topic_messages
    ) AS is_first_half
    FROM winners),
silver AS (
    SELECT * FROM halves
    WHERE is_first_half OR event_time + INTERVAL 5 MINUTE > (
        SELECT coalesce(date_trunc('millisecond', max(event_time)), '-infinity')
        FROM halves WHERE is_first_half))
SELECT {ALERT_COLUMNS}, reading_count FROM {gold("silver")} WHERE is_closed
"""

GOLD_RESTART_NEW_THRESHOLD = f"""
WITH early AS (
    SELECT * FROM sensor_readings
    WHERE event_time + INTERVAL 450 SECOND < (SELECT max(event_time) FROM sensor_readings)),
first_run AS (SELECT {ALERT_COLUMNS}, 3::DOUBLE AS z_threshold FROM {gold("early")} WHERE is_closed)
SELECT * FROM first_run
UNION ALL
SELECT {ALERT_COLUMNS}, 4
FROM {gold("sensor_readings", "4")} ANTI JOIN first_run USING (device_id, window_start)
WHERE is_closed
"""

MEDALLION_REBUILD_RESUME = f"""
WITH bronze AS (
    SELECT *, false AS is_added FROM bronze_messages
    UNION ALL
    SELECT *, true FROM {TOPIC_AS_BRONZE} ANTI JOIN bronze_messages USING ({POSITION_COLUMNS})),
{build_parsing_ctes("bronze")},
silver AS (
    SELECT * FROM valid
    WHERE NOT is_added OR event_time + INTERVAL 5 MINUTE > (
        SELECT coalesce(date_trunc('millisecond', max(event_time)), '-infinity')
        FROM valid WHERE NOT is_added)
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time ORDER BY is_added, kafka_timestamp, {POSITION_COLUMNS}) = 1)
SELECT {ALERT_COLUMNS}, reading_count FROM {gold("silver")} WHERE is_closed
"""

GOLD_CHECKPOINT_RESET = f"""
WITH {PARSED_BRONZE},
silver AS (
    SELECT DISTINCT * FROM sensor_readings
    UNION ALL
    SELECT {READING_COLUMNS} FROM winners ANTI JOIN sensor_readings USING (device_id, event_time))
SELECT {ALERT_COLUMNS}, reading_count FROM {gold("silver")} WHERE is_closed
"""
