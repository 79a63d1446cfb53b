"""Schemas for the Kafka topic, the bronze, silver and gold layers, and manually maintained tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SIGNALS = ("temperature_c", "vibration_mm_s", "pressure_psi")
# Signals keyed by the prefix of their derived columns, e.g. temp_mean or vib_z.
SIGNAL_BY_PREFIX = dict(zip(("temp", "vib", "pressure"), SIGNALS))
ALERT_SIGNAL_BY_PREFIX = {
    prefix: SIGNAL_BY_PREFIX[prefix] for prefix in ("temp", "vib")
}
ALERT_SIGNALS = tuple(ALERT_SIGNAL_BY_PREFIX.values())
LIMIT_COLUMN_BY_SIGNAL = {
    "temperature_c": "temp_limit_c",
    "vibration_mm_s": "vib_limit_mm_s",
}

OFFSET_KEY = ("topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *OFFSET_KEY)
READING_KEY = ("device_id", "event_time")
WINDOW_KEY = ("device_id", "window_start")

OFFSETS = schema(topic=STRING, kafka_partition=INT, kafka_offset=LONG)
_KAFKA_METADATA = schema(OFFSETS, kafka_timestamp=TIMESTAMP)

TOPIC = schema(schema(msg_key=BINARY, msg_value=BINARY), _KAFKA_METADATA)
BRONZE = schema(schema(device_key=STRING, raw_payload=STRING), _KAFKA_METADATA)
DEAD_LETTERS = schema(BRONZE, reject_reason=STRING)

SILVER = schema(
    device_id=STRING,
    event_time=TIMESTAMP,
    temperature_c=DOUBLE,
    vibration_mm_s=DOUBLE,
    pressure_psi=DOUBLE,
    injected_anomaly=BOOLEAN,
)
SILVER_WITH_OFFSETS = schema(SILVER, OFFSETS)

ALERTS = schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    device_id=STRING,
    temp_mean=DOUBLE,
    temp_std=DOUBLE,
    vib_mean=DOUBLE,
    vib_std=DOUBLE,
    is_temp_anomaly=BOOLEAN,
    is_vibration_anomaly=BOOLEAN,
    alert_severity=STRING,
)
# Gold also records the reading count and threshold used to classify each window.
GOLD = schema(ALERTS, reading_count=LONG, z_threshold=DOUBLE)

DEVICES = schema(
    device_id=STRING,
    site=STRING,
    line_id=LONG,
    equipment_type=STRING,
    temp_limit_c=DOUBLE,
    vib_limit_mm_s=DOUBLE,
)
INCIDENTS = schema(
    incident_id=LONG,
    device_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    fault_type=STRING,
    note=STRING,
)
THRESHOLD_CHANGES = schema(
    change_id=LONG, device_id=STRING, valid_from=TIMESTAMP, z_threshold=DOUBLE
)
