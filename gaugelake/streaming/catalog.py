"""Registry of all streams by name, each wired to its streaming source tables."""

from pyspark.sql import DataFrame

from gaugelake.sources import datasets
from gaugelake.sources.lake import Lake
from gaugelake.streaming import evidence, layers, monitors
from gaugelake.streaming.groups import Start, reading
from gaugelake.streaming.notifications import start_notifications
from gaugelake.streaming.online_detector import start_online_detector
from gaugelake.streaming.reading_alerts import start_reading_alerts
from gaugelake.streaming.runner import Stream
from gaugelake.streaming.silences import start_silences


def _start_sessions(readings: DataFrame, lake: Lake) -> Stream:
    silver = datasets.table(lake.spark, lake, "sensor_readings")
    return monitors.start_sessions(readings, lake, backlog=silver.snapshot().recent)


def _start_limit_breaches(readings: DataFrame, lake: Lake) -> Stream:
    return monitors.start_limit_breaches(
        readings, lake, datasets.read(lake.spark, lake, "devices")
    )


def _start_incident_evidence(readings: DataFrame, lake: Lake) -> Stream:
    checkpoint_path = f"{lake.settings.checkpoint(evidence.NAME)}/incidents"
    incidents_df = datasets.read_stream(lake.spark, lake, "incidents", checkpoint_path)
    silver = datasets.table(lake.spark, lake, "sensor_readings")
    return evidence.start_incident_evidence(readings, lake, incidents_df, silver.read)


def _start_online_detector(readings: DataFrame, lake: Lake) -> Stream:
    return start_online_detector(
        readings, lake, datasets.table(lake.spark, lake, "incidents").read
    )


# Listed in dependency order, so that any subset can be run to completion sequentially.
_STREAM_DEFINITIONS = {
    "bronze": (layers.start_bronze, "topic_messages"),
    "silences": (start_silences, "topic_messages"),
    "ingest_latency": (monitors.start_ingest_latency, "topic_messages"),
    "silver": (layers.start_silver, "bronze_messages"),
    "dead_letters": (layers.start_dead_letters, "bronze_messages"),
    "fused": (layers.start_fused, "bronze_messages"),
    "gold": (layers.start_gold, "sensor_readings"),
    "live_gold": (layers.start_live_gold, "sensor_readings"),
    "reading_alerts": (start_reading_alerts, "sensor_readings"),
    "sliding_baselines": (monitors.start_sliding_baselines, "sensor_readings"),
    "sessions": (_start_sessions, "sensor_readings"),
    "device_states": (monitors.start_device_states, "sensor_readings"),
    "limit_breaches": (_start_limit_breaches, "sensor_readings"),
    "incident_evidence": (_start_incident_evidence, "sensor_readings"),
    "online_detector": (_start_online_detector, "sensor_readings"),
    "notifications": (start_notifications, "alert_history"),
}
STREAMS: dict[str, Start] = {
    name: reading(name, start, table)
    for name, (start, table) in _STREAM_DEFINITIONS.items()
}
TOPIC_STREAMS = frozenset(
    name
    for name, (_, table) in _STREAM_DEFINITIONS.items()
    if table == "topic_messages"
)
