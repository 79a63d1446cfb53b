"""Decoding of message bytes and normalization of manually entered labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD instead of failing the job."""
    return F.make_valid_utf8(F.col(binary_col).cast("string"))


def normalize_label(label: Column | str) -> Column:
    """Trim spaces from a label and lowercase it, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(label)), F.lit(""))


def label_or_unknown(label: Column | str) -> Column:
    """Normalize a label, defaulting to `unknown` if it is null or blank."""
    return F.coalesce(normalize_label(label), F.lit(UNKNOWN))
