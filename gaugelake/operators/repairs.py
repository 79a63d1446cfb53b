"""Recovery of readings from payloads with known firmware faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import marked_json, payload
from gaugelake.functions.rows import with_pushdown_barrier
from gaugelake.operators.messages import is_valid
from gaugelake.schemas import OFFSET_KEY, SIGNALS, SILVER, STRING


def recover_readings(rejected: DataFrame) -> DataFrame:
    """Recover readings from rejected messages with array payloads, uppercase keys or decimal commas.

    Each reading includes its message's offset key and its `element_index` in the array, which is 0
    for a single-object payload.
    """
    elements = (
        rejected.select(
            *OFFSET_KEY, _enclose_json(F.col("raw_payload")).alias("enclosed")
        )
        .withColumn("values", marked_json.extract_value_texts(F.col("enclosed")))
        .select(
            *OFFSET_KEY, F.posexplode(_elements()).alias("element_index", "element")
        )
        .filter(F.col("element").startswith("{"))
        .withColumn(
            "members",
            F.map_entries(F.from_json("element", marked_json.OBJECT_MAP_TYPE)),
        )
    )
    raw_fields = {
        name: _get_last_member_value(F.col("members"), name) for name in SILVER.names
    }
    raw_fields |= {
        signal: F.translate(raw_fields[signal], ",", ".") for signal in SIGNALS
    }
    parsed_fields = with_pushdown_barrier(*payload.parse_fields(raw_fields))
    return elements.select(*OFFSET_KEY, "element_index", parsed_fields).filter(
        is_valid()
    )


def _enclose_json(text: Column) -> Column:
    return marked_json.parse_marked_values(marked_json.mark_strings(text), STRING)


def _elements() -> Column:
    """Return an array payload's elements, or any other single value as a one-element array."""
    value = F.get("values", 0)
    array_elements = F.when(value.startswith("["), F.from_json(value, "array<string>"))
    return F.when(F.size("values") == 1, array_elements.otherwise(F.col("values")))


def _get_last_member_value(members: Column, name: str) -> Column:
    matches = F.filter(
        members,
        lambda member: F.lower(member["key"]) == marked_json.STRING_MARKER + name,
    )
    return F.try_element_at(matches, F.lit(-1))["value"]
