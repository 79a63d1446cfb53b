"""Strict, type-aware JSON parsing on top of Spark's `from_json`.

`from_json` alone is too permissive for validation. It ignores trailing content after the first
value, and a field read as a string loses its quoting, so `"true"` is indistinguishable from
`true`. Two extra steps fix both problems:

* `mark_strings` prefixes every string, including keys, with a marker space. A value read as text
  then starts with a space if and only if it was a JSON string.
* `parse_marked_values` wraps the text in an array that ends with an unmarked sentinel. The parser
  only reaches the sentinel if everything before it is well-formed, and marked text cannot match it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from gaugelake.schemas import STRING, schema

STRING_MARKER = " "
OBJECT_MAP_TYPE = MapType(STRING, STRING)

_SENTINEL_KEY = "end"
_SENTINEL_JSON = '{"end":1}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damage",
}
_MARKED_STRING_PATTERN = r'" ((?:[^"\\]++|\\.)*+)"'


def mark_strings(json_text: Column) -> Column:
    """Insert a space after every unescaped quote. After a closing quote it is insignificant whitespace."""
    escaped = json_text
    for escape, unicode_escape in ((r"\\", r"\u005c"), (r"\"", r"\u0022")):
        escaped = F.replace(escaped, F.lit(escape), F.lit(unicode_escape))
    normalized = F.when(json_text.contains("\\"), escaped).otherwise(json_text)
    return F.replace(normalized, F.lit('"'), F.lit('"' + STRING_MARKER))


def build_object_schema(keys: list[str]) -> StructType:
    """Build a schema that reads the given keys of a marked object as marked text."""
    return schema(
        **{STRING_MARKER + key: STRING for key in keys}, **{_SENTINEL_KEY: STRING}
    )


def parse_marked_values(marked_text: Column, value_type: DataType) -> Column:
    """Parse marked, comma-separated values for `sole_object` or `extract_value_texts` to unpack.

    Project the result to a named column before using it, so Spark parses each input only once.
    """
    wrapped_json = F.concat(
        F.lit('{"values":['), marked_text, F.lit("," + _SENTINEL_JSON + "]}")
    )
    return F.from_json(
        wrapped_json,
        schema(values=ArrayType(value_type), damage=STRING),
        _STRICT_JSON_OPTIONS,
    )


def sole_object(enclosed: Column) -> Column:
    """Return the parsed object, or null unless the input was exactly one complete JSON object."""
    values = enclosed["values"]
    is_valid = enclosed["damage"].isNull() & F.get(values, 1)[_SENTINEL_KEY].isNotNull()
    return F.when(is_valid, F.get(values, 0))


def extract_value_texts(enclosed: Column) -> Column:
    """Return the marked text of each value parsed as a string, or null if any was malformed."""
    values = enclosed["values"]
    is_valid = enclosed["damage"].isNull() & (
        F.try_element_at(values, F.lit(-1)) == _SENTINEL_JSON
    )
    return F.when(is_valid, F.slice(values, 1, F.size(values) - 1))


def deduplicate_entries(object_map: Column) -> Column:
    """Return the entries of a parsed object, keeping the last occurrence of each key."""
    keys = F.map_keys(object_map)
    entries = F.map_entries(object_map)
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == F.size(keys) - index,
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(entries)


def is_string(value: Column) -> Column:
    """Check whether a marked value was a JSON string."""
    return value.startswith(STRING_MARKER)


def string_content(value: Column) -> Column:
    """Strip the marker from a marked string or key."""
    return F.substr(value, F.lit(len(STRING_MARKER) + 1))


def as_text(value: Column) -> Column:
    """Return a string's content, or any other value as JSON text, with markers removed."""
    return F.when(is_string(value), string_content(value)).otherwise(
        F.regexp_replace(value, _MARKED_STRING_PATTERN, '"$1"')
    )


def type_name(value: Column) -> Column:
    """Return the JSON type of a marked value. Unquoted NaN and Infinity count as numbers."""
    return (
        F.when(value.isNull(), "null")
        .when(is_string(value), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
