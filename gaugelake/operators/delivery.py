"""Kafka delivery audits: data loss, duplicates, rejects, ordering and partition load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions import marked_json, payload
from gaugelake.functions.clock import (
    floor_to_multiple,
    truncate_to_minute,
    seconds_between,
)
from gaugelake.functions.text import decode_utf8
from gaugelake.operators import messages
from gaugelake.operators.skew import look_up, with_running_max
from gaugelake.schemas import ARRIVAL_ORDER, READING_KEY, SIGNALS, SILVER
from gaugelake.sources.workspace import materialize, store

PARTITION = ("topic", "kafka_partition")
# Offsets are unique within a partition, so this also caps the number of messages per block.
OFFSET_BLOCK = 2**18
PARTITION_COUNTS = (6, 12, 24, 48, 96)


def reconcile_ingest(bronze: DataFrame) -> DataFrame:
    """Count bronze rows by ingestion outcome for each partition and arrival minute.

    `stored_rows` is the sum of `repeated_rows`, `rejected`, `duplicates` and `accepted`.
    """
    stored_messages = (
        messages.parse_payloads(bronze)
        .groupBy(*ARRIVAL_ORDER, *READING_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.bool_and(messages.is_valid()).alias("is_valid"),
        )
    )
    # Keeping `copies` gives both uses of `stored_messages` the same plan, so Spark parses and shuffles once.
    first_deliveries = messages.get_first_deliveries(
        stored_messages.filter("is_valid"), [*ARRIVAL_ORDER, "copies"]
    )
    outcomes = stored_messages.unionByName(
        first_deliveries.select(*ARRIVAL_ORDER, F.lit(True).alias("is_winner")),
        allowMissingColumns=True,
    )
    return outcomes.groupBy(
        *PARTITION, truncate_to_minute("kafka_timestamp").alias("arrival_minute")
    ).agg(
        F.sum("copies").alias("stored_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
        (F.count_if("is_valid") - F.count_if("is_winner")).alias("duplicates"),
        F.count_if("is_winner").alias("accepted"),
    )


def count_rejects(bronze: DataFrame) -> DataFrame:
    """Count rejected messages per sender and reason, with their share of the sender's total."""
    validated = messages.with_reject_reason(bronze)
    count = F.count("*")
    return (
        messages.deduplicate_by_offset(
            validated, "device_key", "reject_reason", "kafka_timestamp"
        )
        .groupBy("device_key", "reject_reason")
        .agg(
            count.alias("rejected"),
            (count / F.sum(count).over(Window.partitionBy("device_key"))).alias(
                "reject_share"
            ),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .filter(F.col("reject_reason").isNotNull())
    )


def profile_payload_fields(bronze: DataFrame) -> DataFrame:
    """Report message count, sender count and time range per top-level payload field and JSON type.

    Standard payloads differ only in their values, so they are masked and counted per sender before parsing.
    """
    shape = payload.mask_standard_values(F.col("raw_payload")).alias("shape")
    shape_counts = (
        messages.deduplicate_by_offset(bronze, "device_key", "kafka_timestamp", shape)
        .groupBy("device_key", "shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    marked_shape = marked_json.mark_strings(F.col("shape"))
    return (
        shape_counts.withColumn(
            "enclosed",
            marked_json.parse_marked_values(marked_shape, marked_json.OBJECT_MAP_TYPE),
        )
        .withColumn("members", marked_json.sole_object(F.col("enclosed")))
        .select("*", F.inline(marked_json.deduplicate_entries(F.col("members"))))
        .groupBy(
            marked_json.string_content(F.col("key")).alias("field_name"),
            marked_json.type_name(F.col("value")).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("device_key").alias("senders"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("field_name").isin(SILVER.names))
    )


def find_duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Find readings delivered at multiple offsets and count their distinct versions."""
    valid_messages = messages.filter_valid_messages(bronze)
    return (
        messages.deduplicate_by_offset(
            valid_messages, "kafka_timestamp", *READING_KEY, *SIGNALS
        )
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct(*SIGNALS).alias("versions"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
        .filter(F.col("deliveries") > 1)
    )


def offset_gaps(bronze: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Find gaps between stored offsets, with the arrival times before and after each gap.

    Offset blocks are scanned in parallel; gaps between blocks are found from their boundaries alone.
    """
    offsets = bronze.select(
        *PARTITION,
        floor_to_multiple(F.col("kafka_offset"), block).alias("block"),
        F.col("kafka_offset").alias("low"),
        F.col("kafka_timestamp").alias("low_time"),
    )
    offset_ranges = offsets.distinct().withColumns(
        {"high": F.col("low"), "high_time": F.col("low_time")}
    )
    block_ranges = offsets.groupBy(*PARTITION, "block").agg(
        F.min("low").alias("low"),
        F.min_by("low_time", "low").alias("low_time"),
        F.max("low").alias("high"),
        F.max_by("low_time", "low").alias("high_time"),
    )
    return _find_gaps_between_ranges(offset_ranges, "block").unionByName(
        _find_gaps_between_ranges(block_ranges)
    )


def _find_gaps_between_ranges(ranges: DataFrame, *extra_keys: str) -> DataFrame:
    offset_window = Window.partitionBy(*PARTITION, *extra_keys).orderBy("low")
    first_missing = F.lag("high").over(offset_window) + 1
    return ranges.select(
        *PARTITION,
        first_missing.alias("first_missing"),
        (F.col("low") - 1).alias("last_missing"),
        (F.col("low") - first_missing).alias("missing_count"),
        F.lag("high_time").over(offset_window).alias("before_timestamp"),
        F.col("low_time").alias("after_timestamp"),
    ).filter(F.col("missing_count") > 0)


def compute_ingest_backlog(topic: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute how far bronze lags behind the topic for each partition.

    `waiting_messages` counts messages after the last stored offset. `expired_offsets` counts offsets
    between that one and the topic's earliest available offset, lost to retention before ingestion.
    """
    stored_offsets = materialize(
        bronze.groupBy(*PARTITION).agg(
            F.max("kafka_offset").alias("last_stored_offset")
        )
    )
    offset = F.col("kafka_offset")
    last_stored = F.col("last_stored_offset")
    is_pending = last_stored.isNull() | (offset > last_stored)
    topic_offsets = (
        look_up(topic.select(*ARRIVAL_ORDER), stored_offsets, PARTITION, "left")
        .groupBy(*PARTITION)
        .agg(
            F.min(offset).alias("first_held_offset"),
            F.max(offset).alias("last_held_offset"),
            F.count_if(is_pending).alias("waiting_messages"),
            F.min(F.when(is_pending, F.col("kafka_timestamp"))).alias("waiting_since"),
        )
    )
    expired_count = F.greatest(F.col("first_held_offset") - last_stored - 1, F.lit(0))
    return stored_offsets.join(topic_offsets, list(PARTITION), "full").withColumns(
        {
            "waiting_messages": F.zeroifnull("waiting_messages"),
            "expired_offsets": expired_count,
        }
    )


def device_order(bronze: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Audit delivery order per device: key mismatches, partitions used and out-of-order events."""
    is_key_mismatch = ~F.col("device_key").eqNullSafe(F.col("device_id"))
    valid_messages = messages.filter_valid_messages(bronze)
    deliveries = store(
        messages.deduplicate_by_offset(
            valid_messages, *READING_KEY, is_key_mismatch.alias("wrong_key")
        )
    )
    with_max_event_time = with_running_max(
        deliveries,
        ["device_id", *PARTITION],
        F.col("kafka_offset"),
        block,
        newest=F.col("event_time"),
    )
    lateness_seconds = seconds_between("event_time", "newest")
    return with_max_event_time.groupBy("device_id").agg(
        F.count("*").alias("messages"),
        F.count_distinct(*PARTITION).alias("partitions_used"),
        F.count_if("wrong_key").alias("key_mismatches"),
        F.count_if(lateness_seconds > 0).alias("out_of_order"),
        F.max(lateness_seconds).alias("max_setback_seconds"),
    )


def profile_partition_load(topic: DataFrame) -> DataFrame:
    """Report each partition's traffic, most frequent key and load relative to the topic mean."""
    key_stats = topic.groupBy(*PARTITION, "msg_key").agg(
        F.count("*").alias("sent"),
        F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("bytes"),
    )
    has_key = F.col("msg_key").isNotNull()
    top_key = F.min(
        F.when(has_key, F.struct((-F.col("sent")).alias("fewer"), "msg_key"))
    )
    partition_stats = key_stats.groupBy(*PARTITION).agg(
        F.sum("sent").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.sum(F.when(has_key, 0).otherwise(F.col("sent"))).alias("keyless"),
        F.count("msg_key").alias("distinct_keys"),
        top_key["msg_key"].alias("top_key"),
        F.zeroifnull(-top_key["fewer"]).alias("top_key_messages"),
    )
    mean_load = F.avg("messages").over(Window.partitionBy("topic"))
    return partition_stats.withColumns(
        {"top_key": decode_utf8("top_key"), "load_ratio": F.col("messages") / mean_load}
    )


def simulate_partition_counts(
    topic: DataFrame, partition_counts: Sequence[int] = PARTITION_COUNTS
) -> DataFrame:
    """Simulate the distribution of each topic's keyed messages for each candidate partition count.

    Keys are assigned by CRC-32 modulo the partition count, as in librdkafka. Adding partitions stops
    helping once a single key dominates the busiest one. Messages with a null or empty key can go to
    any partition, so they are excluded.
    """
    key_counts = (
        topic.filter(F.octet_length("msg_key") > 0).groupBy("topic", "msg_key").count()
    )
    num_partitions = F.col("partition_count")
    max_load = F.max("load")
    total_load = F.sum("load")
    return (
        key_counts.withColumn(
            "partition_count", F.explode(F.lit(sorted(set(partition_counts))))
        )
        .groupBy("topic", num_partitions, F.pmod(F.crc32("msg_key"), num_partitions))
        .agg(F.sum("count").alias("load"))
        .groupBy("topic", num_partitions)
        .agg(
            (num_partitions - F.count("*")).alias("idle_partitions"),
            max_load.alias("busiest_messages"),
            (max_load / total_load).alias("busiest_share"),
            (max_load / total_load * num_partitions).alias("load_ratio"),
        )
    )


def find_hot_keys(topic: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find keys that account for more than `min_share` of all keyed messages.

    Counts are exact: each task shuffles one row per key, which costs no more than a sketch.
    """
    keyed_messages = topic.filter(F.col("msg_key").isNotNull())
    return (
        keyed_messages.groupBy(decode_utf8("msg_key").alias("device_key"))
        .agg(F.count("*").alias("estimated_messages"))
        .withColumn("total_messages", keyed_messages.agg(F.count("*")).scalar())
        .filter(F.col("estimated_messages") > min_share * F.col("total_messages"))
    )
