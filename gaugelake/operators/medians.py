"""Exact medians for groups of any size.

`skewed_keys` must list every group that is too large for one task (see `skew.find_skewed_keys`), since
all others are sorted in memory. Skewed groups are aggregated to value counts and ranked across many
tasks. In both cases the task count scales with the row count, so memory per task stays bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.stats import median_of_sorted
from gaugelake.operators.readings import distinct_readings, filter_finite, window_start
from gaugelake.operators.skew import (
    TASK_ROWS,
    broadcast_if_small,
    process_by_group_size,
    find_skewed_keys,
    with_cumulative_sums,
    choose_task_count,
)
from gaugelake.schemas import READING_KEY
from gaugelake.sources.workspace import materialize, store


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    skewed_keys: DataFrame | None,
    with_mad: bool = False,
    task_rows: int = TASK_ROWS,
    drop_repeats: bool = False,
) -> DataFrame:
    """Return one row per group with the exact median of each column as `<column>_median`.

    `with_mad` adds the median absolute deviation as `<column>_mad`. If `df` holds readings,
    `drop_repeats` deduplicates them, which needs no extra shuffle for non-skewed groups.

    `df` is evaluated more than once, so it should be materialized or cheap to compute.
    """

    def compute_in_task(non_skewed_df: DataFrame) -> DataFrame:
        repartitioned = non_skewed_df.repartition(
            choose_task_count(df, task_rows), *keys
        )
        values = repartitioned.distinct() if drop_repeats else repartitioned
        arrays = _collect_by_key(
            values, keys, *(F.collect_list(column).alias(column) for column in columns)
        )
        return _compute_medians_from_arrays(arrays, columns, with_mad)

    def compute_distributed(skewed_df: DataFrame) -> DataFrame:
        values = distinct_readings(skewed_df, part_of=df) if drop_repeats else skewed_df
        return _compute_medians_distributed(values, keys, columns, task_rows, with_mad)

    return process_by_group_size(df, skewed_keys, compute_in_task, compute_distributed)


def compute_minute_medians(
    readings: DataFrame, *signals: str, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute the exact median of each signal's usable values per device and minute, as `<signal>_median`.

    Non-skewed minutes use `collect_set`, which deduplicates their rows in the same shuffle.
    """
    keys = ["window_start", "device_id"]

    def compute_in_task(non_skewed_df: DataFrame) -> DataFrame:
        repartitioned = non_skewed_df.repartition(
            choose_task_count(readings, task_rows), *keys
        )
        reading_sets = _collect_by_key(
            repartitioned,
            keys,
            F.collect_set(F.struct("event_time", *signals)).alias("once"),
        )
        return _compute_medians_from_arrays(
            reading_sets.select(*keys, *(f"once.{signal}" for signal in signals)),
            signals,
        )

    return process_by_group_size(
        filter_finite(readings).select(*READING_KEY, *signals, window_start()),
        find_skewed_keys(readings, [window_start(), "device_id"], task_rows),
        compute_in_task,
        lambda skewed_df: _compute_medians_distributed(
            skewed_df.distinct(), keys, signals, task_rows
        ),
    )


def _collect_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    # Collecting sorts rows by key. Dates and IDs share prefixes, so a leading hash speeds up comparisons.
    return (
        df.groupBy(F.xxhash64(*keys).alias("key_hash"), *keys)
        .agg(*aggregates)
        .drop("key_hash")
    )


def _compute_medians_from_arrays(
    arrays: DataFrame, columns: Sequence[str], with_mad: bool = False
) -> DataFrame:
    def compute_sorted_deviations(column: str) -> Column:
        return F.sort_array(
            F.transform(column, lambda value: F.abs(value - F.col(f"{column}_median")))
        )

    medians = arrays.withColumns(
        {column: F.sort_array(column) for column in columns}
    ).withColumns(
        {f"{column}_median": median_of_sorted(F.col(column)) for column in columns}
    )
    if with_mad:
        medians = medians.withColumns(
            {column: compute_sorted_deviations(column) for column in columns}
        ).withColumns(
            {f"{column}_mad": median_of_sorted(F.col(column)) for column in columns}
        )
    return medians.drop(*columns)


def _compute_medians_distributed(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    task_rows: int,
    with_mad: bool = False,
) -> DataFrame:
    series_keys = [*keys, "column"]
    # Salt with the input partition ID so that a stuck sensor's value is not shuffled to a single task.
    salted_keys = [*series_keys, "value", "source"]
    values = (
        store(df.select(*keys, *columns))
        .unpivot(list(keys), list(columns), "column", "value")
        .withColumn("source", F.spark_partition_id())
    )
    grouped = values.repartition(
        choose_task_count(values, task_rows), *salted_keys
    ).groupBy(*salted_keys)
    value_counts = store(grouped.count().drop("source"))
    medians = materialize(
        _compute_median_from_counts(value_counts, series_keys, "median", task_rows)
    )
    if with_mad:
        abs_deviation = F.abs(F.col("value") - F.col("median"))
        deviations = value_counts.join(
            broadcast_if_small(medians), series_keys
        ).withColumn("value", abs_deviation)
        medians = medians.join(
            _compute_median_from_counts(deviations, series_keys, "mad", task_rows),
            series_keys,
        )

    return medians.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("column") == column, F.col(statistic))).alias(
                f"{column}_{statistic}"
            )
            for statistic in medians.drop(*series_keys).columns
            for column in columns
        )
    )


def _compute_median_from_counts(
    counts: DataFrame, keys: Sequence[str], output_column: str, task_rows: int
) -> DataFrame:
    midpoint_offset = 2 * F.col("count_up_to") - F.col("count_total")
    lower_median = F.min(F.when(midpoint_offset >= 0, F.col("value")))
    upper_median = F.min(F.when(midpoint_offset > 0, F.col("value")))
    cumulative_counts = with_cumulative_sums(
        counts, keys, "value", ["count"], task_rows
    )
    return cumulative_counts.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias(output_column)
    )
