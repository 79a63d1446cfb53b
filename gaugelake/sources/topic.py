"""The message topic, backed by Kafka or by a Parquet directory that emulates it."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators.messages import with_kafka_message
from gaugelake.operators.skew import TASK_ROWS, with_row_number
from gaugelake.schemas import TOPIC
from gaugelake.sources.tables import Table, create_empty_df
from gaugelake.sources.workspace import store

# The columns of Spark's Kafka source, in the order of the topic's declared schema.
KAFKA_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
FOLDER_PARTITIONS = 6
EARLIEST = "earliest"
_OFFSETS_BY_TOPIC_SCHEMA = "map<string, map<string, long>>"


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Select the Kafka source columns and rename them to match the topic schema."""
    return kafka_df.select(*KAFKA_COLUMNS).toDF(*TOPIC.names)


def iter_producer_batches(
    readings: DataFrame, turn_rows: int = TASK_ROWS
) -> Iterator[DataFrame]:
    """Yield readings as batches of Kafka records that must be sent sequentially.

    Kafka only guarantees ordering per producer, so one task at a time sends a device's records. Only
    sending is serial: a skewed device is sorted and encoded in parallel, and each batch holds at most
    `turn_rows` records per device.
    """
    numbered_df = with_kafka_message(
        with_row_number(readings, ["device_id"], "event_time")
    )
    records_df = store(
        numbered_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "place"
        )
    )
    for start_row in range(
        0, records_df.agg(F.zeroifnull(F.max("place") + 1)).first()[0], turn_rows
    ):
        batch_df = records_df.filter(
            F.col("place").between(start_row, start_row + turn_rows - 1)
        )
        yield batch_df.repartition("key").sortWithinPartitions("place").drop("place")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the packages from `gaugelake.session.get_connector_packages`."""

    spark: SparkSession
    name: str
    servers: str
    starting_offsets: str = EARLIEST

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options.

        Expired offsets do not fail the read; `offset_gaps` reports the data loss afterwards.
        Large partitions are split into offset ranges so that they are read in parallel.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def read(self) -> DataFrame:
        """Read the messages that the topic still retains."""
        return from_kafka_rows(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def read_stream(self, checkpoint: str | None = None) -> DataFrame:
        """Stream messages from the starting offsets."""
        return from_kafka_rows(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, readings: DataFrame) -> None:
        """Publish readings as keyed JSON, in event-time order per device."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        for batch_df in iter_producer_batches(readings):
            batch_df.write.save(format="kafka", **options)


class FolderTopic(Table):
    """Topic messages stored as Parquet, with Kafka-style partitions and offsets."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        starting_offsets: str = EARLIEST,
    ) -> None:
        super().__init__(spark, path, TOPIC)
        self.name = name
        self.starting_offsets = starting_offsets

    def read_stream(self, checkpoint: str | None = None) -> DataFrame:
        """Stream messages from the starting offsets. Partitions without one are read in full."""
        messages_df = super().read_stream()
        if self.starting_offsets == EARLIEST:
            return messages_df
        offsets = F.from_json(
            F.lit(self.starting_offsets), _OFFSETS_BY_TOPIC_SCHEMA, {"mode": "FAILFAST"}
        )
        start_offset = offsets[F.col("topic")][F.col("kafka_partition").cast("string")]
        return messages_df.filter(
            F.coalesce(F.col("kafka_offset") >= start_offset, F.lit(True))
        )

    def publish(self, readings: DataFrame) -> None:
        """Append readings as keyed JSON, assigning offsets in event-time order.

        The device ID is the only partition key. Each partition's offsets continue from the stored ones
        without gaps and are assigned in parallel, even for a skewed partition. Readings are encoded
        last because their JSON would make the shuffle several times larger.
        """
        existing_df = (
            self.read() if self.exists() else create_empty_df(self.spark, TOPIC)
        )
        # Safe to broadcast: at most one row per partition, and the partition count is fixed.
        next_offsets_df = F.broadcast(
            existing_df.filter(F.col("topic") == self.name)
            .filter(F.col("kafka_partition").between(0, FOLDER_PARTITIONS - 1))
            .groupBy("kafka_partition")
            .agg((F.max("kafka_offset") + 1).alias("next_offset"))
        )
        partitioned_df = readings.withColumn(
            "kafka_partition", F.pmod(F.hash("device_id"), F.lit(FOLDER_PARTITIONS))
        )
        ranked_df = with_row_number(partitioned_df, ["kafka_partition"], "event_time")
        kafka_metadata = {
            "topic": F.lit(self.name),
            "kafka_offset": F.zeroifnull("next_offset") + F.col("place"),
        }
        records_df = ranked_df.join(
            next_offsets_df, "kafka_partition", "left"
        ).withColumns(kafka_metadata)
        with_kafka_message(records_df).select(*TOPIC.names).write.mode(
            "append"
        ).parquet(self.path)
