"""Helpers to start, drain and stop streaming queries with a shared state store configuration."""

import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugelake.config import AVAILABLE_NOW_TRIGGER
from gaugelake.sources.files import HadoopFileSystem
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import MicroBatch, Table
from gaugelake.sources.workspace import cached

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state off-heap and lets it exceed memory; each batch uploads only its changelog.
_STATE_CONF = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_FS_CONF = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# For streams that emit nothing when only the watermark advances: defer state eviction to the next input batch.
DISABLE_NO_DATA_BATCHES_CONF = {
    f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "false"
}


class StreamFailed(RuntimeError):
    """Raised when a streaming query fails. The original error is chained as the cause."""

    def __init__(self, name: str) -> None:
        super().__init__(f"the {name} stream failed")
        self.name = name


@dataclass(frozen=True)
class Stream:
    """A running query and its output table. As a context manager, stops the query on exit."""

    name: str
    query: StreamingQuery
    table: Table

    def __enter__(self) -> "Stream":
        return self

    def __exit__(self, *_) -> None:
        self.query.stop()

    def check(self) -> None:
        """Raise `StreamFailed` if the query has failed."""
        if error := self.query.exception():
            raise StreamFailed(self.name) from error

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        try:
            self.query.processAllAvailable()
        except StreamingQueryException as error:
            raise StreamFailed(self.name) from error

    def finish(self) -> DataFrame:
        """Process all available input, stop the query, and return the output table's rows."""
        with self:
            self.catch_up()
        return self.table.read()


def start_append_stream(
    df: DataFrame, lake: Lake, name: str, *confs: Mapping[str, str]
) -> Stream:
    """Append finalized rows to the table `name` exactly once, using Spark's native sink."""
    table = lake.sink_table(name, df.schema)
    writer = (
        _observe_row_count(df)
        .writeStream.format(table.format)
        .option("path", table.path)
    )
    return Stream(name, _start_query(writer, lake, name, confs), table)


def start_upsert_stream(
    df: DataFrame,
    lake: Lake,
    name: str,
    keys: Sequence[str],
    dated_by: str | None = None,
) -> Stream:
    """Upsert the changed rows of an aggregation into the table `name` after every batch."""
    table = lake.table(name, df.schema, dated_by)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.upsert(batch_df, keys, batch)
        table.remove_own_outdated()

    return Stream(
        name,
        start_foreach_batch(
            df, lake, name, upsert_batch, DISABLE_NO_DATA_BATCHES_CONF, mode="update"
        ),
        table,
    )


def start_foreach_batch(
    df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    *confs: Mapping[str, str],
    mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch. The last batch may be replayed after a crash."""
    checkpoint = lake.settings.checkpoint(name)
    may_replay = HadoopFileSystem(lake.spark, checkpoint).exists(
        f"{checkpoint}/offsets"
    )
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_replay
        batch = MicroBatch(query_id.result(), batch_id)
        if may_replay:
            may_replay = False
            # `write_batch` skips committed batches, but Spark must still evaluate the rows to update its state.
            with cached(batch_df):
                batch_df.count()
                write_batch(batch_df, batch)
        else:
            write_batch(batch_df, batch)

    query = _start_query(
        _observe_row_count(df).writeStream.outputMode(mode).foreachBatch(process_batch),
        lake,
        name,
        confs,
    )
    query_id.set_result(query.id)
    return query


def get_query_name(lake: Lake, stream_name: str) -> str:
    """Return a stream's Spark query name, which differs between lakes that share a session."""
    return f"{stream_name}-{zlib.crc32(lake.settings.checkpoint(stream_name).encode()):08x}"


def _observe_row_count(df: DataFrame) -> DataFrame:
    return df.observe("output", F.count("*").alias("rows"))


def _start_query(
    writer: DataStreamWriter, lake: Lake, name: str, confs: Sequence[Mapping[str, str]]
) -> StreamingQuery:
    checkpoint = lake.settings.checkpoint(name)
    trigger = lake.settings.trigger(name)
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    conf = _STATE_CONF | (
        _MOUNTED_FS_CONF
        if HadoopFileSystem(lake.spark, checkpoint).is_mounted()
        else {}
    )
    if lake.spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and the default of 200 is too many for one machine.
        conf["spark.sql.shuffle.partitions"] = str(
            lake.spark.sparkContext.defaultParallelism
        )
    for overrides in confs:
        conf |= overrides
    with _temporary_conf_defaults(lake.spark, conf):
        return (
            writer.queryName(get_query_name(lake, name))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, conf: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so a query can copy them at startup."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
