"""DuckDB SQL fragments shared by the `*_sql` modules.

The reference queries favour simplicity over scalability, so that they validate the Spark code
independently instead of mirroring it. Each table must be registered as a view with the same name.
"""

READING_COLUMNS = "device_id, event_time, temperature_c, vibration_mm_s, pressure_psi, injected_anomaly"
POSITION_COLUMNS = "topic, kafka_partition, kafka_offset"
ALERT_COLUMNS = """window_start, window_end, device_id, temp_mean, temp_std, vib_mean, vib_std,
    is_temp_anomaly, is_vibration_anomaly, alert_severity"""
THRESHOLDS = "(SELECT unnest([2, 2.5, 3, 3.5, 4])::DOUBLE AS z_threshold)"


def minute(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the minute."""
    return f"time_bucket(INTERVAL 1 MINUTE, {timestamp})"


def utc_date(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_period(grain: str, timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour or day."""
    return f"date_trunc({grain}, {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"


def decode_utf8(blob: str) -> str:
    """Return SQL that decodes a blob as UTF-8, replacing invalid bytes with U+FFFD.

    DuckDB substitutes `?` for invalid bytes, so literal question marks are escaped during decoding.
    """
    escaped = rf"replace({blob}::VARCHAR, '?', '\xEE\x80\x80')::BLOB"
    return (
        f"translate(decode({escaped}, 'replace'), '?' || chr(57344), chr(65533) || '?')"
    )


def severity(first_flag: str, second_flag: str) -> str:
    """Return SQL for the severity: critical if both flags are true, warning if one is, otherwise normal."""
    return f"""CASE WHEN {first_flag} AND {second_flag} THEN 'critical'
        WHEN {first_flag} OR {second_flag} THEN 'warning' ELSE 'normal' END"""


def select_typed_fields(source: str, key: str = "name", number: str = "text") -> str:
    """Build a query over `source` that adds the six typed reading fields parsed from its JSON `body`.

    `key` and `number` are SQL expressions that can normalise each JSON key (`name`) and each
    measurement string (`text`), respectively.
    """

    def extract_last_value(field: str) -> str:
        reversed_keys = f"list_reverse([{key} FOR name IN json_keys(body)])"
        return f"list_reverse(body -> '$.*')[list_position({reversed_keys}, '{field}')] AS {field}_json"

    def parse_measurement(field: str) -> str:
        text = f"[trim({number}) FOR text IN [{field}_json ->> '$']][1]"
        return rf"""CASE
            WHEN regexp_matches({field}_json::VARCHAR, '^-?\d') THEN {field}_json::VARCHAR::DOUBLE
            WHEN json_type({field}_json) <> 'VARCHAR' THEN NULL
            WHEN regexp_full_match({text}, 'NaN|[+-]?(Infinity|inf)') THEN {text}::DOUBLE
            WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
                THEN rtrim({text}, 'dDfF')::DOUBLE
        END AS {field}"""

    field_names = READING_COLUMNS.split(", ")
    iso_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""
    SELECT * EXCLUDE ({", ".join(f"{name}_json" for name in field_names)}),
        device_id_json ->> '$' AS device_id,
        CASE
            WHEN regexp_full_match(event_time_json::VARCHAR, '-?\d{{1,11}}')
                THEN to_timestamp(event_time_json::VARCHAR::BIGINT)
            WHEN regexp_full_match(event_time_json ->> '$', '{iso_pattern}')
                THEN TRY_CAST((event_time_json ->> '$') || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(event_time_json ->> '$', '{iso_pattern}(Z|[+-]\d\d(:?\d\d)?)')
                THEN TRY_CAST(event_time_json ->> '$' AS TIMESTAMPTZ)
        END AS event_time,
        {", ".join(map(parse_measurement, field_names[2:5]))},
        CASE injected_anomaly_json::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false
        END AS injected_anomaly
    FROM (SELECT *, {", ".join(map(extract_last_value, field_names))} FROM {source})"""


def build_parsing_ctes(bronze: str) -> str:
    """Build the `parsed` (all rows), `valid` and `winners` (deduplicated readings) CTEs over `bronze`."""
    return rf"""
    bodies AS (
        SELECT *, CASE WHEN json_type(TRY_CAST(raw_payload AS JSON)) = 'OBJECT'
            THEN TRY_CAST(raw_payload AS JSON) END AS body
        FROM {bronze}),
    parsed AS (
        SELECT * EXCLUDE (body), CASE
            WHEN regexp_full_match(coalesce(raw_payload, ''), '[ \t\r\n]*') THEN 'empty_payload'
            WHEN body IS NULL THEN 'malformed_json'
            WHEN device_id IS NULL THEN 'missing_device_id'
            WHEN event_time IS NULL THEN 'bad_event_time'
            WHEN temperature_c IS NULL THEN 'bad_temperature'
            WHEN vibration_mm_s IS NULL THEN 'bad_vibration'
            WHEN pressure_psi IS NULL THEN 'bad_pressure' END AS reject_reason
        FROM ({select_typed_fields("bodies")})),
    valid AS (SELECT DISTINCT * FROM parsed WHERE reject_reason IS NULL),
    winners AS (
        SELECT * FROM valid
        QUALIFY row_number() OVER (
            PARTITION BY device_id, event_time ORDER BY kafka_timestamp, {POSITION_COLUMNS}) = 1)"""


def flag_columns(threshold: str = "3") -> str:
    """Return SQL that derives both anomaly flags and the severity from window means and standard deviations."""
    temp_flag, vib_flag = (
        f"coalesce(NOT isnan({signal}_mean) AND abs({signal}_mean) > {threshold} * {signal}_std, false)"
        for signal in ("temp", "vib")
    )
    return f"""{temp_flag} AS is_temp_anomaly, {vib_flag} AS is_vibration_anomaly,
        {severity(temp_flag, vib_flag)} AS alert_severity"""


def gold(readings: str, threshold: str = "3") -> str:
    """Build a subquery that aggregates `readings` into gold windows, with `reading_count` and `is_closed`."""
    return f"""(
    SELECT *, {flag_columns(threshold)},
        window_end + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM {readings}) AS is_closed
    FROM (
        SELECT {minute("event_time")} AS window_start,
            {minute("event_time")} + INTERVAL 1 MINUTE AS window_end, device_id,
            avg(temperature_c) AS temp_mean, stddev_samp(temperature_c) AS temp_std,
            avg(vibration_mm_s) AS vib_mean, stddev_samp(vibration_mm_s) AS vib_std,
            count(*) AS reading_count
        FROM {readings} GROUP BY ALL))"""


TOPIC_AS_BRONZE = f"""(
    SELECT {decode_utf8("msg_key")} AS device_key, {decode_utf8("msg_value")} AS raw_payload,
        {POSITION_COLUMNS}, kafka_timestamp
    FROM topic_messages)"""

PARSED_BRONZE = build_parsing_ctes("bronze_messages")
PARSED_TOPIC = build_parsing_ctes(TOPIC_AS_BRONZE)

USABLE_READINGS_CTE = f"""
    usable AS (
        SELECT DISTINCT *, {minute("event_time")} AS window_start, {utc_date("event_time")} AS event_date
        FROM sensor_readings
        WHERE isfinite(temperature_c) AND isfinite(vibration_mm_s) AND isfinite(pressure_psi)),
    signal_values AS (
        SELECT device_id, event_time, window_start, event_date,
            unnest(['temperature_c', 'vibration_mm_s', 'pressure_psi']) AS signal,
            unnest([temperature_c, vibration_mm_s, pressure_psi]) AS value
        FROM usable)"""

TICKETS_CTE = """
    tickets AS (
        SELECT * REPLACE (coalesce(ended_at, 'infinity') AS ended_at) FROM incidents
        WHERE device_id IS NOT NULL AND started_at <= coalesce(incidents.ended_at, 'infinity'))"""

DEVICE_MINUTES_CTE = """
    device_minutes AS (
        SELECT device_id, window_start, CASE
            WHEN bool_or(alert_history.alert_severity = 'critical') THEN 'critical'
            WHEN bool_or(alert_history.alert_severity = 'warning') THEN 'warning'
            ELSE 'normal' END AS alert_severity
        FROM alert_history GROUP BY device_id, window_start),
    alert_minutes AS (SELECT * FROM device_minutes WHERE alert_severity <> 'normal')"""
