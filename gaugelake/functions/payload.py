"""Parsing, validation and serialization of the six-field message payload.

The parsers take marked values (see `marked_json`) and return null for invalid input, so a
malformed message never fails a job, regardless of the session's ANSI mode.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions import marked_json
from gaugelake.schemas import SIGNALS, SILVER

_DATE_HOUR_MINUTE_PATTERN = r"^ \d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Epoch seconds for years 1 to 9999, matching the range of the ISO format.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Standard layout sent by stock firmware: fields in schema order, without escapes or exponents.
_PLAIN_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,15})(?:\.\d{1,20})?"
_STANDARD_LAYOUT_PATTERN = (
    r'^\{"device_id": ?"[^"\\\x00-\x1f]*+"'
    r', ?"event_time": ?"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)"'
    + "".join(f', ?"{signal}": ?{_PLAIN_NUMBER_PATTERN}' for signal in SIGNALS)
    + r'(?:, ?"injected_anomaly": ?(?:true|false|null))?\}\z'
)

_REASON_FOR_MISSING = {
    "device_id": "missing_device_id",
    "event_time": "bad_event_time",
    "temperature_c": "bad_temperature",
    "vibration_mm_s": "bad_vibration",
    "pressure_psi": "bad_pressure",
}
REQUIRED_FIELDS = tuple(_REASON_FOR_MISSING)

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def parse_event_time(value: Column) -> Column:
    """Parse an ISO 8601 timestamp (UTC if it has no time zone) or integer epoch seconds."""
    with_seconds = F.regexp_replace(value, _DATE_HOUR_MINUTE_PATTERN + "(?!:)", "$0:00")
    normalized = (
        F.when(
            value.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            value,
        )
        .when(
            value.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            with_seconds,
        )
        .when(
            value.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?\z"),
            F.concat(with_seconds, F.lit("Z")),
        )
    )
    epoch_seconds = value.try_cast("long")
    return F.when(marked_json.is_string(value), normalized.try_cast("timestamp")).when(
        epoch_seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(epoch_seconds)
    )


def parse_measurement(value: Column) -> Column:
    """Parse a JSON number, or a string containing a decimal number, NaN or infinity, as a double."""
    is_unquoted_non_finite = value.isin("NaN", "Infinity", "-Infinity")
    is_hex = value.contains("x") | value.contains("X")
    is_signed_nan = value.contains("-NaN") | value.contains("+NaN")
    return F.when(
        ~is_unquoted_non_finite & ~is_hex & ~is_signed_nan, value.try_cast("double")
    )


def parse_label(value: Column) -> Column:
    """Parse a JSON boolean. Quoted strings and numbers return null."""
    return F.when(value.isin("true", "false"), value == "true")


def parse_fields(values: Mapping[str, Column]) -> list[Column]:
    """Parse the marked field values into the six typed columns of a reading."""
    return [
        marked_json.as_text(values["device_id"]).alias("device_id"),
        parse_event_time(values["event_time"]).alias("event_time"),
        *(parse_measurement(values[signal]).alias(signal) for signal in SIGNALS),
        parse_label(values["injected_anomaly"]).alias("injected_anomaly"),
    ]


def split_standard_payload(payload: Column) -> Column:
    """Split a standard-layout payload on double quotes; return null for any other payload.

    This is the fast path: nearly all messages use this layout, and splitting costs half as much
    as parsing JSON.
    """
    return F.when(payload.rlike(_STANDARD_LAYOUT_PATTERN), F.split(payload, '"'))


def parse_standard_fields(tokens: Column) -> list[Column]:
    """Parse the tokens from `split_standard_payload` into the same columns as `parse_fields`."""
    device_id, event_time, *unquoted = (
        F.get(tokens, index) for index in (3, 7, 10, 12, 14, 16)
    )
    *measurements, label = (F.btrim(token, F.lit(":, }")) for token in unquoted)
    return [
        device_id.alias("device_id"),
        event_time.try_cast("timestamp").alias("event_time"),
        *(
            value.try_cast("double").alias(signal)
            for signal, value in zip(SIGNALS, measurements)
        ),
        parse_label(label).alias("injected_anomaly"),
    ]


def mask_standard_values(payload: Column) -> Column:
    """Replace a standard-layout payload with one of three templates that has the same fields and types.

    Other payloads are returned unchanged.
    """
    placeholders = {"device_id": "", "event_time": "", **dict.fromkeys(SIGNALS, 0)}
    has_label = payload.endswith("true}") | payload.endswith("false}")
    template = (
        F.when(has_label, json.dumps(placeholders | {"injected_anomaly": False}))
        .when(
            payload.endswith("null}"),
            json.dumps(placeholders | {"injected_anomaly": None}),
        )
        .otherwise(json.dumps(placeholders))
    )
    return F.when(payload.rlike(_STANDARD_LAYOUT_PATTERN), template).otherwise(payload)


def reject_reason() -> Column:
    """Return the first validation failure for a parsed message, or null if it is a valid reading."""
    payload = F.col("raw_payload")
    reason = F.when(payload.isNull() | payload.rlike(r"^[ \t\r\n]*\z"), "empty_payload")
    reason = reason.when(~F.col("is_object"), "malformed_json")
    for field, reason_code in _REASON_FOR_MISSING.items():
        reason = reason.when(F.col(field).isNull(), reason_code)
    return reason


def serialize_payload() -> Column:
    """Serialize a reading's columns to a JSON object that round-trips through `parse_fields`."""
    return F.to_json(F.struct(*SILVER.names), _WRITE_OPTIONS)
