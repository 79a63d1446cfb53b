"""Ordered operations on aggregated time series, such as per-minute device summaries.

Inputs must be pre-aggregated. A per-minute series grows by at most 1,440 rows a day,
regardless of the device's event rate.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_DAY, micros_between, period_start
from gaugelake.schemas import DOUBLE, schema

State = tuple[float, ...]


def scan_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    input_columns: Sequence[str],
    output_columns: Sequence[str],
    update_state: Callable[..., State],
) -> DataFrame:
    """Run a stateful scan over each series and append the state after each row as `output_columns`.

    `update_state(state, *values)` returns the next state and receives None at the start of a series.
    Spark partitions and sorts the rows; a task holds one Arrow batch at a time, not a whole series.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_key = state = None
        for batch in batches:
            states = []
            for key, values in zip(
                _iter_row_tuples(batch, keys), _iter_row_tuples(batch, input_columns)
            ):
                state = update_state(state if key == previous_key else None, *values)
                previous_key = key
                states.append(state)
            for index, name in enumerate(output_columns):
                column = pa.array(
                    [row_state[index] for row_state in states], pa.float64()
                )
                batch = batch.append_column(name, column)
            yield batch

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, order_by)
    return sorted_df.mapInArrow(
        scan_partition, schema(df.schema, **dict.fromkeys(output_columns, DOUBLE))
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge time intervals (`first_time`, `last_time`) that are at most `max_gap` microseconds apart.

    Returns one row per merged interval, with the totals of `sum_columns`. Intervals are merged
    within each day first, so only a key's daily results are shuffled to a single task.
    """
    daily_spans = spans.withColumn("day", period_start("first_time", MICROS_PER_DAY))
    return _merge_adjacent_spans(
        _merge_adjacent_spans(daily_spans, [*keys, "day"], max_gap, sum_columns),
        keys,
        max_gap,
        sum_columns,
    )


def _iter_row_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
    )


def _merge_adjacent_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, sum_columns: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy("first_time")
    previous_max_end = F.max("last_time").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", micros_between(previous_max_end, "first_time") > max_gap
        )
        .withColumn("chain", F.count_if("after_gap").over(ordered_window))
        .groupBy(*keys, "chain")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("chain")
    )
