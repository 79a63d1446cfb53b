"""Tests for settings and the connector configuration derived from them."""

import pytest
from pyspark.sql.types import DataType

from gaugelake.config import Settings
from gaugelake.schemas import GOLD, TOPIC
from gaugelake.session import get_connector_packages, build_session_conf
from gaugelake.sources import datasets
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import DeltaTable, create_empty_df
from gaugelake.sources.topic import from_kafka_rows


def test_defaults():
    settings = Settings.from_env({})
    assert [settings.trigger(name) for name in ("bronze", "silver", "gold")] == [
        "10 seconds",
        "10 seconds",
        "15 seconds",
    ]
    assert (settings.z_threshold, settings.watermark_seconds) == (3, 300)
    assert settings.dashboard_refresh_seconds == 15
    assert (
        len(
            {
                settings.checkpoint(name)
                for name in ("bronze", "silver", "gold", "sessions")
            }
        )
        == 4
    )


def test_arguments_override_environment_variables():
    environment = {"Z_THRESHOLD": "4", "GOLD_PATH": "/gold", "LAKE_ROOT": "/a"}
    settings = Settings.from_env(
        environment, lake_root="/b", candidate_thresholds="1,2.5"
    )
    assert (settings.z_threshold, settings.candidate_thresholds) == (4.0, (1.0, 2.5))
    assert (settings.path("gold"), settings.path("silver")) == (
        "/gold",
        "/b/tables/silver",
    )


@pytest.mark.parametrize(
    "environment",
    [
        {"Z_THRESHOLD": "nan"},
        {"Z_THRESHOLD": "0"},
        {"CANDIDATE_THRESHOLDS": "2,-1"},
        {"TABLE_FORMAT": "csv"},
        {"WATERMARK_SECONDS": "-1"},
    ],
)
def test_rejects_invalid_settings(environment):
    with pytest.raises(ValueError):
        Settings.from_env(environment)


def test_includes_only_required_connector_packages():
    assert get_connector_packages(Settings(topic_folder="topic")) == []
    assert get_connector_packages(Settings(spark_extra_packages="a:b:1,c:d:2")) == [
        "a:b:1",
        "c:d:2",
    ]
    assert get_connector_packages(Settings(table_format="delta"), "4.1.2") == [
        "org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2",
        "io.delta:delta-spark_2.13:4.1.0",
    ]


def test_session_conf_includes_required_connector_packages():
    assert "spark-sql-kafka" in build_session_conf(Settings())["spark.jars.packages"]
    assert "spark.jars.packages" not in build_session_conf(
        Settings(topic_folder="topic")
    )
    assert "spark.jars.packages" not in build_session_conf(Settings(), uses_topic=False)


def test_kafka_source_starts_at_earliest_offset_and_tolerates_data_loss(spark):
    assert Lake(
        spark, Settings(kafka_bootstrap_servers="broker:9092")
    ).topic.read_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sensor-readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    kafka_schema = DataType.fromDDL(
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int"
    )
    assert from_kafka_rows(create_empty_df(spark, kafka_schema)).schema == TOPIC


def test_table_format_applies_to_all_tables(lake):
    delta_lake = lake.with_settings(table_format="delta")
    tables = (
        delta_lake.bronze,
        delta_lake.silver,
        delta_lake.gold,
        delta_lake.sink_table("sessions", TOPIC),
    )
    assert all(isinstance(table, DeltaTable) and not table.exists() for table in tables)
    assert isinstance(delta_lake.table("states", TOPIC), DeltaTable)


def test_reader_uses_writer_table_definition_for_missing_layer(spark, lake):
    delta_lake = lake.with_settings(table_format="delta")
    gold_table = datasets.table(spark, delta_lake, "alert_history")
    assert (type(gold_table), gold_table.schema, gold_table.dated_by) == (
        DeltaTable,
        GOLD,
        "window_start",
    )
