"""Ingestion audits, from the Kafka topic through bronze to silver."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators import delivery, messages, timeliness
from gaugelake.schemas import SILVER
from gaugelake.sources import datasets
from gaugelake.sources.datasets import Source


def _read_bronze(spark: SparkSession, source: Source) -> DataFrame:
    return datasets.read_for_json(spark, source, "bronze_messages")


def payload_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every bronze message, valid or not, into typed columns, deduplicated by offset."""
    return messages.deduplicate_by_offset(
        messages.parse_payloads(_read_bronze(spark, source)), *SILVER.names
    )


def ingest_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count bronze rows by ingestion outcome for each partition and arrival minute."""
    return delivery.reconcile_ingest(_read_bronze(spark, source))


def reject_reason_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected payloads by message key and reject reason."""
    return delivery.count_rejects(_read_bronze(spark, source))


def payload_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the observed payload fields and types, including those not in the declared schema."""
    return delivery.profile_payload_fields(_read_bronze(spark, source))


def duplicate_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find readings that were delivered more than once."""
    return delivery.find_duplicate_deliveries(_read_bronze(spark, source))


def offset_gap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find offset ranges that are missing from bronze."""
    return delivery.offset_gaps(datasets.read(spark, source, "bronze_messages"))


def ingest_backlog_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report bronze consumer lag per partition and the number of offsets that expired unread."""
    topic = datasets.read(spark, source, "topic_messages")
    return delivery.compute_ingest_backlog(
        topic, datasets.read(spark, source, "bronze_messages")
    )


def device_order_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report key mismatches, partitions used and out-of-order messages per device."""
    return delivery.device_order(_read_bronze(spark, source))


def partition_load_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile how evenly message keys distribute traffic across partitions."""
    return delivery.profile_partition_load(
        datasets.read(spark, source, "topic_messages")
    )


def partition_count_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate whether adding partitions would reduce the load on the hottest one."""
    return delivery.simulate_partition_counts(
        datasets.read(spark, source, "topic_messages")
    )


def approx_noisy_senders(spark: SparkSession, source: Source) -> DataFrame:
    """Find hot keys that each account for more than 2% of the topic's keyed messages."""
    return delivery.find_hot_keys(datasets.read(spark, source, "topic_messages"))


def late_reading_audit(
    spark: SparkSession, source: Source, watermark_seconds: int = 300
) -> DataFrame:
    """Find late messages that a streaming watermark would have dropped."""
    return timeliness.find_late_messages(_read_bronze(spark, source), watermark_seconds)


def watermark_delay_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Report the data loss for each candidate watermark delay."""
    return timeliness.compute_watermark_losses(_read_bronze(spark, source))


def alert_latency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how long each one-minute window's alerts wait for the watermark."""
    return timeliness.compute_alert_latency(_read_bronze(spark, source))


def device_clock_skew(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each device's clock is ahead, behind or within tolerance."""
    return timeliness.clock_skew(_read_bronze(spark, source))
