"""Convert Kafka messages to typed readings: decode, parse, validate and deduplicate."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import marked_json, payload
from gaugelake.functions.stats import all_of
from gaugelake.functions.text import decode_utf8
from gaugelake.schemas import ARRIVAL_ORDER, BRONZE, OFFSET_KEY, SILVER


def to_bronze(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8 without parsing, trimming or filtering."""
    decoded_columns = {
        "device_key": decode_utf8("msg_key"),
        "raw_payload": decode_utf8("msg_value"),
    }
    return messages.withColumns(decoded_columns).select(*BRONZE.names)


def parse_payloads(bronze: DataFrame) -> DataFrame:
    """Add the six typed payload fields and `is_object` to every row.

    The fields are emitted by a single-row generator to block predicate pushdown, which would
    otherwise repeat the parsing for each field that a filter references.
    """
    tokens, fallback, fields = _build_parse_expressions()
    return (
        bronze.withColumn("pieces", tokens)
        .withColumn("unusual", fallback)
        .select(*bronze.columns, fields)
    )


@cache
def _build_parse_expressions() -> tuple[Column, Column, Column]:
    """Build the parse expressions, cached because they take thousands of JVM calls and never vary."""
    raw_payload = F.col("raw_payload")
    tokens = F.col("pieces")
    standard_fields = F.struct(
        *payload.parse_standard_fields(tokens), F.lit(True).alias("is_object")
    )
    return (
        payload.split_standard_payload(raw_payload),
        F.when(tokens.isNull(), _parse_any_json(raw_payload)),
        F.inline(F.coalesce("unusual", F.array(standard_fields))),
    )


def _parse_any_json(text: Column) -> Column:
    """Parse the typed fields into a single-element array. Each `transform` binds a result for reuse."""

    def to_typed_struct(members: Column) -> Column:
        fields = payload.parse_fields(
            {name: members[marked_json.STRING_MARKER + name] for name in SILVER.names}
        )
        return F.struct(*fields, members.isNotNull().alias("is_object"))

    parsed = marked_json.parse_marked_values(
        marked_json.mark_strings(text), marked_json.build_object_schema(SILVER.names)
    )
    return F.transform(
        F.transform(F.array(parsed), marked_json.sole_object), to_typed_struct
    )


def is_valid() -> Column:
    """Check that a parsed message has a device ID, an event time and all three measurements."""
    return all_of(F.col(field).isNotNull() for field in payload.REQUIRED_FIELDS)


def filter_valid_messages(bronze: DataFrame) -> DataFrame:
    """Return the parsed rows with a valid reading, including redeliveries and duplicate rows."""
    return parse_payloads(bronze).filter(is_valid()).drop("is_object")


def with_reject_reason(bronze: DataFrame) -> DataFrame:
    """Parse all rows and add `reject_reason`, which is null for valid rows."""
    return (
        parse_payloads(bronze)
        .withColumn("reject_reason", payload.reject_reason())
        .drop("is_object")
    )


def deduplicate_by_offset(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the offset key and `columns`, dropping duplicates re-ingested after a reset."""
    return messages.select(*OFFSET_KEY, *columns).distinct()


def get_first_deliveries(
    valid_messages: DataFrame,
    columns: Sequence[str] = tuple(SILVER.names),
    keys: Sequence[str] = ("event_time", "device_id"),
    **aggregates: Column,
) -> DataFrame:
    """Return `columns` from each reading's earliest message, plus `aggregates` over all its messages.

    Messages are ordered by arrival time and then offset key, so the result is independent of
    partitioning. Partial aggregation collapses redeliveries before the shuffle. Event time is the
    first key because Spark sorts by the keys, and IDs with a common prefix are slow to compare.
    """
    value_columns = [name for name in columns if name not in (*keys, *ARRIVAL_ORDER)]
    return (
        valid_messages.groupBy(*keys)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, *value_columns)).alias("winner"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(
            *(name if name in keys else f"winner.{name}" for name in columns),
            *aggregates,
        )
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Return the valid, deduplicated readings from bronze."""
    return get_first_deliveries(filter_valid_messages(bronze))


def with_kafka_message(readings: DataFrame) -> DataFrame:
    """Add a UTF-8 message key and JSON value to each reading, using event time as the Kafka timestamp."""
    return readings.withColumns(
        {
            "msg_key": F.col("device_id").cast("binary"),
            "msg_value": payload.serialize_payload().cast("binary"),
            "kafka_timestamp": F.col("event_time"),
        }
    )
