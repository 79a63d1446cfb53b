"""Helpers for processing DataFrames as Arrow batches inside Spark tasks."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake.llm.arrays import change_mask, lengths_to_offsets
from gaugelake.sources import workspace

# Approximate amount of text a task processes at a time. A single larger text is never split.
BATCH_BYTES = 4 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, Sequence | np.ndarray | pa.Array]


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most roughly `max_bytes` of `column` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        if batch.num_rows:
            n_slices = math.ceil(byte_offsets[-1] / max_bytes)
            slice_starts = np.flatnonzero(
                change_mask(byte_offsets[:-1] * n_slices // byte_offsets[-1])
            ).tolist()
            for start, end in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
                yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns."""
    schema = _arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from _to_arrow_table(columns, schema).to_batches()

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema_ddl: str,
):
    """Run `applyInArrow` with a function that returns a dict of columns. Group sizes must be bounded.

    Groups are compute-heavy for their size, so an explicit repartition prevents Spark from coalescing
    small partitions.
    """
    schema = _arrow_schema(schema_ddl)
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), schema), schema_ddl
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `keys`."""
    schema = _arrow_schema(schema_ddl)
    n_partitions = get_shuffle_partitions(left_df.sparkSession)
    # `toDF` assigns new column IDs, avoiding ambiguity when both sides derive from the same DataFrame.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left_df, right_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda left, right: _to_arrow_table(func(left, right), schema), schema_ddl
    )


def annotate(
    df: DataFrame,
    make_annotator: Callable[[], Callable[[pa.RecordBatch], Columns]],
    schema_ddl: str,
    text: str = "text",
) -> DataFrame:
    """Add the `schema_ddl` columns without a shuffle, replacing same-named columns as `withColumns` does.

    Each task calls `make_annotator` once and applies the returned annotator to each batch.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    added_names = {name.lower() for name in added_schema.names}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_names
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *added_schema]
    )
    arrow_schema = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        annotator = None
        for batch in limit_batch_bytes(batches, text):
            annotator = annotator or make_annotator()
            columns = [
                *batch.select(passthrough_indices).columns,
                *_to_arrow_table(annotator(batch), arrow_schema).columns,
            ]
            yield from pa.table(columns, names=output_schema.names).to_batches()

    return df.mapInArrow(process_partition, output_schema)


def with_passthrough_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` and return only the columns of `df`.

    Columns outside `input_cols` are temporarily renamed so they cannot collide with any it adds.
    """
    aliases = [
        name if name in input_cols else f"_carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared workspace and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return workspace.store(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pydict(columns, schema) if columns else schema.empty_table()
