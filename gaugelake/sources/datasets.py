"""Read input tables by name from a live lake or a directory of `<name>.parquet` datasets."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from gaugelake import schemas
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import Table
from gaugelake.sources.topic import KafkaTopic

Source = str | PathLike | Lake

SCHEMAS = {
    "topic_messages": schemas.TOPIC,
    "bronze_messages": schemas.BRONZE,
    "sensor_readings": schemas.SILVER,
    "alert_history": schemas.ALERTS,
    "stored_windows": schemas.ALERTS,
    "devices": schemas.DEVICES,
    "incidents": schemas.INCIDENTS,
    "threshold_changes": schemas.THRESHOLD_CHANGES,
}
_LAYER_BY_DATASET = {
    "bronze_messages": "bronze",
    "sensor_readings": "silver",
    "alert_history": "gold",
    "stored_windows": "gold",
}

# At or above this size per core, a table has enough row groups to keep every core busy.
_SPLITTABLE_BYTES_PER_CORE = 16 * 1024 * 1024


def table(spark: SparkSession, source: Source, name: str) -> Table | KafkaTopic:
    """Return the named input table with its declared schema."""
    if not isinstance(source, Lake):
        return Table(spark, f"{str(source).rstrip('/')}/{name}.parquet", SCHEMAS[name])
    if name == "topic_messages":
        return source.topic
    return source.input_table(_LAYER_BY_DATASET.get(name, name), SCHEMAS[name])


def read(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table and select its declared columns."""
    return table(spark, source, name).read().select(*SCHEMAS[name].names)


def read_stream(
    spark: SparkSession, source: Source, name: str, checkpoint: str | None = None
) -> DataFrame:
    """Stream a table's existing rows, followed by any rows appended later."""
    return table(spark, source, name).read_stream(checkpoint)


def read_for_json(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read messages for JSON parsing, repartitioning small tables across all cores.

    Parsing JSON costs several times as much as a shuffle, so a low file count must not limit
    parallelism. Large tables already have enough input splits and are not shuffled.
    """
    source_table = table(spark, source, name)
    return _repartition_if_small(source_table.read(), source_table)


def stream_for_json(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Stream messages for JSON parsing. Size is checked once, so use for a backlog, not a growing table."""
    source_table = table(spark, source, name)
    return _repartition_if_small(source_table.read_stream(), source_table)


def _repartition_if_small(df: DataFrame, source_table: Table | KafkaTopic) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        isinstance(source_table, Table)
        and source_table.size() < cores * _SPLITTABLE_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df
