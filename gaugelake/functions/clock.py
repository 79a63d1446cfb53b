"""Timestamp arithmetic in integer microseconds, so results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.stats import any_of

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Time grains for long-term rollups.
GRAINS = {"hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def period_start(ts: Column | str, period_micros: int) -> Column:
    """Return the start of the epoch-aligned period of length `period_micros` that contains `ts`."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(ts), period_micros))


def truncate_to_minute(ts: Column | str) -> Column:
    """Truncate `ts` to the start of its UTC minute."""
    return period_start(ts, MICROS_PER_MINUTE)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of `ts`."""
    epoch_days = F.call_function(
        "div",
        floor_to_multiple(F.unix_micros(ts), MICROS_PER_DAY),
        F.lit(MICROS_PER_DAY),
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add a signed number of microseconds to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, or null if `micros` is None."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def is_on_days(ts_col: str, days: Sequence[date] | None) -> Column:
    """Check whether `ts_col` falls on one of the UTC `days`; always true if `days` is None.

    Comparing against literals lets the scan use file statistics to skip other days.
    """
    if days is None:
        return F.lit(True)
    day_starts = ((day - date(1970, 1, 1)).days * MICROS_PER_DAY for day in days)
    return any_of(
        F.col(ts_col).between(
            timestamp_literal(start), timestamp_literal(start + MICROS_PER_DAY - 1)
        )
        for start in day_starts
    )
