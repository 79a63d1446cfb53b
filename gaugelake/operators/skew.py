"""Skew-aware joins and window operations for groups that are too large for one task.

A single device may produce a third of all rows, so raw rows are never partitioned by device alone.
Operations ordered by time or offset are split into blocks, which exchange only one summary row
each. Operations ordered by value have no natural blocks, so `find_skewed_keys` counts the groups
first, and those above the limit are range-partitioned.

Group keys must not be null.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugelake.functions.clock import floor_to_multiple
from gaugelake.schemas import BINARY, STRING
from gaugelake.sources.workspace import materialize, store

# Maximum number of rows from one group that a task may hold in memory.
TASK_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# A stream's rows cannot be counted per key in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 64


def choose_task_count(rows: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """Return a task count that uses every core, with at most about `task_rows` rows per task. Triggers a count."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / max(task_rows, 1)),
    )


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[Column | str], task_rows: int = TASK_ROWS
) -> DataFrame | None:
    """Return the keys of groups with more than `task_rows` rows, or None if there are none."""
    skewed_keys = _get_skewed_group_sizes(rows, keys, task_rows).drop("count")
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)


def process_by_group_size(
    rows: DataFrame,
    skewed_keys: DataFrame | None,
    process_regular: Callable[[DataFrame], DataFrame],
    process_skewed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `process_skewed` to groups in `skewed_keys` and `process_regular` to the rest, then union the results."""
    if skewed_keys is None:
        return process_regular(rows)
    regular_df, skewed_df = (
        rows.join(skewed_keys, skewed_keys.columns, how) for how in ("anti", "semi")
    )
    return process_regular(regular_df).unionByName(process_skewed(skewed_df))


def is_broadcastable(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether the estimated in-memory size fits `max_bytes`. Assumes a flat schema and triggers a job."""
    variable_width_columns = (
        field.name for field in rows.schema if field.dataType in (STRING, BINARY)
    )
    fixed_bytes = F.lit(8 * (len(rows.columns) + 1))
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in variable_width_columns),
        fixed_bytes,
    )
    return rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= max_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough. The input should be stored or materialized."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
    task_rows: int = TASK_ROWS,
    counted_in: str | None = None,
) -> DataFrame:
    """Join a stored or materialized lookup `table`, using a broadcast or salted join to avoid skew.

    A small table is broadcast. Otherwise rows are counted per key, and each skewed key gets salt
    buckets in proportion to its count. Spark's AQE skew join is not sufficient: it is disabled in
    stateful streams, and skipped when an aggregation on the same keys follows.

    If `table` has one row per key and already holds those counts, `counted_in` names their column.

    The salt is derived from the input partition ID. This also distributes exact duplicates and,
    unlike a random salt, is deterministic across task retries.
    """
    keys = list(keys)
    if is_broadcastable(table, max_bytes):
        return rows.join(F.broadcast(table), keys, how)

    join_sides = (rows.withColumn("salt", F.spark_partition_id()), table)
    if rows.isStreaming:
        rows, table = (
            side.withColumn("salts", F.lit(STREAM_SALT_BUCKETS)) for side in join_sides
        )
    else:
        num_salts = F.ceil(F.col("count") / task_rows).alias("salts")
        if counted_in:
            skewed_counts = table.select(
                *keys, F.col(counted_in).alias("count")
            ).filter(F.col("count") > task_rows)
        else:
            skewed_counts = _get_skewed_group_sizes(rows, keys, task_rows)
        salts_per_key = broadcast_if_small(skewed_counts.select(*keys, num_salts))
        rows, table = (
            side.join(salts_per_key, keys, "left").fillna({"salts": 1})
            for side in join_sides
        )
    salted_df = rows.withColumn("salt", F.pmod("salt", "salts")).drop("salts")
    replicated_df = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    ).drop("salts")
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    block_size: int,
    **values: Column,
) -> DataFrame:
    """Add a per-group running maximum for each named expression in `values`.

    `order_by` must be an integer, and ties share a window frame. Each task processes one block of
    width `block_size` at a time. `rows` is read twice, so it should be stored or materialized.
    """
    blocks = rows.withColumns(
        {"order": order_by, "block": floor_to_multiple(order_by, block_size), **values}
    )
    preceding_blocks = _before(keys, "block")
    preceding_maxima = blocks.groupBy(*keys, "block").agg(
        *(
            F.max(F.max(name)).over(preceding_blocks).alias(f"carried_{name}")
            for name in values
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("order")
    return blocks.join(preceding_maxima, [*keys, "block"]).select(
        *rows.columns,
        *(
            F.greatest(F.max(name).over(block_window), f"carried_{name}").alias(name)
            for name in values
        ),
    )


def with_row_number(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add `place`, a zero-based row number per group in `order_by` order. Each task numbers one range partition.

    Ties are broken by input partition ID, so even exact duplicates are distributed across partitions.
    """
    sort_columns = [*keys, order_by, "source"]
    # Range boundaries are sampled. Store the rows to keep the boundaries and generated IDs stable.
    partitioned_df = store(
        rows.withColumn("source", F.spark_partition_id())
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    offset = F.zeroifnull(F.sum(F.count("*")).over(_before(keys, "range"))) - F.min(
        "serial"
    )
    range_offsets = materialize(
        partitioned_df.groupBy(*keys, "range").agg(offset.alias("shift"))
    )
    row_number = F.col("serial") + F.col("shift")
    return look_up(partitioned_df, range_offsets, [*keys, "range"]).select(
        *rows.columns, row_number.alias("place")
    )


def with_cumulative_sums(
    counts: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weights: Sequence[str],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add each weight column's inclusive cumulative sum in `order_by` order, and its group total.

    The columns are named `<weight>_up_to` and `<weight>_total`. Sums are computed in range partitions of
    about `task_rows` rows. `counts` is read more than once, so it should be stored or materialized.
    """
    num_partitions = choose_task_count(counts, task_rows)
    # Range boundaries are sampled. Store the rows so both reads below see the same boundaries.
    partitioned_df = store(
        counts.repartitionByRange(num_partitions, *keys, order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_ranges = _before(keys, "range")
    group_window = Window.partitionBy(*keys)
    range_sums = partitioned_df.groupBy(*keys, "range").agg(
        *(
            F.sum(F.sum(weight)).over(preceding_ranges).alias(f"{weight}_below")
            for weight in weights
        ),
        *(
            F.sum(F.sum(weight)).over(group_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )
    range_window = Window.partitionBy(*keys, "range").orderBy(order_by)
    joined_df = look_up(partitioned_df, materialize(range_sums), [*keys, "range"])
    return joined_df.repartition(num_partitions, *keys, "range").select(
        *counts.columns,
        *(
            (F.zeroifnull(f"{weight}_below") + F.sum(weight).over(range_window)).alias(
                f"{weight}_up_to"
            )
            for weight in weights
        ),
        *(f"{weight}_total" for weight in weights),
    )


def _get_skewed_group_sizes(
    rows: DataFrame, keys: Sequence[Column | str], task_rows: int
) -> DataFrame:
    return materialize(rows.groupBy(*keys).count().filter(F.col("count") > task_rows))


def _before(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
