"""Shared configuration for all streams and jobs."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields

from gaugelake.functions.rules import CANDIDATE_THRESHOLDS, DEFAULT_THRESHOLD

# Special triggers: process all available data and stop, or run micro-batches back to back.
AVAILABLE_NOW_TRIGGER = "available-now"
ZERO_INTERVAL_TRIGGER = "0 seconds"

LAYERS = ("bronze", "silver", "gold")
TABLE_FORMATS = ("parquet", "delta")


@dataclass(frozen=True)
class Settings:
    """Storage locations and streaming options.

    Every field can be set by the environment variable of the same name in upper case. Empty paths
    default to a location under `lake_root`. Messages are read from Kafka unless `topic_folder`
    points to a Parquet directory to use in place of the topic.
    """

    lake_root: str = "data"
    table_format: str = "parquet"
    spark_extra_packages: str = ""

    kafka_bootstrap_servers: str = "localhost:29092"
    kafka_topic: str = "sensor-readings"
    starting_offsets: str = "earliest"
    topic_folder: str = ""

    bronze_path: str = ""
    silver_path: str = ""
    gold_path: str = ""
    board_path: str = ""
    devices_path: str = ""
    incidents_path: str = ""
    threshold_changes_path: str = ""

    bronze_checkpoint: str = ""
    silver_checkpoint: str = ""
    gold_checkpoint: str = ""

    bronze_trigger: str = "10 seconds"
    silver_trigger: str = "10 seconds"
    gold_trigger: str = "15 seconds"
    monitor_trigger: str = "10 seconds"
    dashboard_refresh_seconds: float = 15.0

    z_threshold: float = DEFAULT_THRESHOLD
    candidate_thresholds: tuple[float, ...] = CANDIDATE_THRESHOLDS
    watermark_seconds: int = 300

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"table_format must be one of {TABLE_FORMATS}: {self.table_format!r}"
            )
        for threshold in (self.z_threshold, *self.candidate_thresholds):
            if not 0 < threshold < math.inf:
                raise ValueError(
                    f"a threshold must be positive and finite: {threshold}"
                )
        if self.watermark_seconds < 0:
            raise ValueError(
                f"watermark_seconds must not be negative: {self.watermark_seconds}"
            )

    @classmethod
    def from_env(cls, environ: Mapping[str, str], **overrides: str) -> "Settings":
        """Parse settings from strings. Precedence: keyword overrides, then the environment, then defaults."""
        values = {}
        for field in fields(cls):
            raw_value = overrides.get(field.name, environ.get(field.name.upper()))
            if raw_value is not None:
                is_list = isinstance(field.default, tuple)
                values[field.name] = (
                    tuple(map(float, raw_value.split(",")))
                    if is_list
                    else field.type(raw_value)
                )
        return cls(**values)

    @property
    def watermark_delay(self) -> str:
        """The watermark delay as a Spark interval string."""
        return f"{self.watermark_seconds} seconds"

    def path(self, table: str) -> str:
        """Return the storage path of a medallion layer or any other table."""
        return getattr(self, f"{table}_path", "") or f"{self.lake_root}/tables/{table}"

    def checkpoint(self, stream: str) -> str:
        """Return the stream's dedicated checkpoint location."""
        return (
            getattr(self, f"{stream}_checkpoint", "")
            or f"{self.lake_root}/checkpoints/{stream}"
        )

    def trigger(self, stream: str) -> str:
        """Return the trigger for a layer's stream, or `monitor_trigger` for any other stream."""
        return getattr(self, f"{stream}_trigger", self.monitor_trigger)


def every_trigger(trigger: str) -> dict[str, str]:
    """Build setting overrides that apply the same trigger to all streams."""
    return {f"{stream}_trigger": trigger for stream in (*LAYERS, "monitor")}
