"""Filtering and deduplication shared by most analyses of silver readings."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import truncate_to_minute, utc_date
from gaugelake.functions.stats import all_of, is_finite
from gaugelake.operators.skew import TASK_ROWS, process_by_group_size, find_skewed_keys
from gaugelake.schemas import READING_KEY, SIGNALS


def filter_finite(readings: DataFrame) -> DataFrame:
    """Keep rows with a non-null device ID and event time, and three finite measurements."""
    has_key = all_of(F.col(name).isNotNull() for name in READING_KEY)
    return readings.filter(has_key & all_of(map(is_finite, SIGNALS)))


def usable(readings: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of deduplicated finite readings. Assumes duplicates are exact copies."""
    return distinct_readings(filter_finite(readings).select(*READING_KEY, *columns))


def distinct_readings(
    readings: DataFrame, part_of: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows, holding about `TASK_ROWS` in memory per task. Triggers a count.

    A plain `distinct` holds a whole file split in memory for partial aggregation, even though
    duplicates are rare. A large table is therefore repartitioned first, based on its row count. Only
    skewed (minute, device) keys can contain very many duplicates, so those still use partial aggregation.

    If `readings` is a subset of a table, pass that table as `part_of`. The subset may be concentrated
    in a few splits, so the full table's row count determines the number of partitions.
    """
    num_partitions = math.ceil(
        (readings if part_of is None else part_of).count() / TASK_ROWS
    )
    if num_partitions <= readings.sparkSession.sparkContext.defaultParallelism:
        return readings.distinct()
    return process_by_group_size(
        readings.select("*", window_start()),
        find_skewed_keys(readings, [window_start(), "device_id"], TASK_ROWS),
        lambda regular_df: regular_df.select(*readings.columns)
        .repartition(num_partitions, *READING_KEY)
        .distinct(),
        lambda skewed_df: skewed_df.select(*readings.columns).distinct(),
    )


def window_start() -> Column:
    """Return `event_time` truncated to the UTC minute."""
    return truncate_to_minute("event_time").alias("window_start")


def event_date() -> Column:
    """Return the UTC date of `event_time`."""
    return utc_date("event_time").alias("event_date")
