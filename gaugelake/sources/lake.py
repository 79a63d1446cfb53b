"""Access to a deployment's topic and tables."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugelake import schemas
from gaugelake.config import AVAILABLE_NOW_TRIGGER, LAYERS, Settings, every_trigger
from gaugelake.sources.memory import BatchStateStore
from gaugelake.sources.staged import DATA_SUBDIRS, StagedTable
from gaugelake.sources.tables import DeltaTable, Table
from gaugelake.sources.topic import FolderTopic, KafkaTopic
from gaugelake.sources.workspace import new_temp_path

StoredTable = StagedTable | DeltaTable


@dataclass(frozen=True)
class Lake:
    """Provides the topic and tables defined by `settings`, in the configured table format."""

    spark: SparkSession
    settings: Settings

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        purpose: str,
        trigger: str = AVAILABLE_NOW_TRIGGER,
        **settings,
    ) -> "Lake":
        """Create an empty lake in the shared working directory, isolated from live tables."""
        root = new_temp_path(spark, purpose)
        return cls(
            spark, Settings(lake_root=root, **every_trigger(trigger), **settings)
        )

    def with_settings(self, **overrides) -> "Lake":
        """Return a copy of this lake with the given settings overridden."""
        return Lake(self.spark, replace(self.settings, **overrides))

    @cached_property
    def topic(self) -> KafkaTopic | FolderTopic:
        """The input topic, backed by Kafka or a directory."""
        name = self.settings.kafka_topic
        starting_offsets = self.settings.starting_offsets
        if self.settings.topic_folder:
            return FolderTopic(
                self.spark, name, self.settings.topic_folder, starting_offsets
            )
        return KafkaTopic(
            self.spark, name, self.settings.kafka_bootstrap_servers, starting_offsets
        )

    @cached_property
    def bronze(self) -> StoredTable:
        """Raw messages, partitioned by arrival date."""
        return self.table("bronze", schemas.BRONZE, "kafka_timestamp")

    @cached_property
    def silver(self) -> StoredTable:
        """Typed readings, partitioned by event date."""
        return self.table("silver", schemas.SILVER, "event_time")

    @cached_property
    def gold(self) -> StoredTable:
        """One-minute windows with alert severities, partitioned by window start date."""
        return self.table("gold", schemas.GOLD, "window_start")

    @cached_property
    def dead_letters(self) -> StoredTable:
        """Rejected messages with their rejection reasons, partitioned by arrival date."""
        return self.table("dead_letters", schemas.DEAD_LETTERS, "kafka_timestamp")

    def table(
        self, name: str, schema: StructType, dated_by: str | None = None
    ) -> StoredTable:
        """Return a table that both streams and repair jobs can write to."""
        return self.table_at(self.settings.path(name), schema, dated_by)

    def table_at(
        self, path: str, schema: StructType, dated_by: str | None = None
    ) -> StoredTable:
        """Return the same kind of table as `table`, at an explicit path."""
        return (DeltaTable if self._is_delta else StagedTable)(
            self.spark, path, schema, dated_by
        )

    def input_table(self, name: str, schema: StructType) -> Table:
        """Return a table for reading. Also supports externally written Parquet files and directories."""
        parquet_table = Table(self.spark, self.settings.path(name), schema)
        entries = parquet_table.files.names(parquet_table.path)
        is_staged = set(entries) <= set(DATA_SUBDIRS) if entries else name in LAYERS
        is_delta = parquet_table.files.exists(f"{parquet_table.path}/_delta_log")
        if not (is_staged or is_delta):
            return parquet_table
        # A reader that starts first may have to create the layer, so it must use the writer's definition.
        return getattr(self, name) if name in LAYERS else self.table(name, schema)

    def save(
        self, name: str, rows: DataFrame, dated_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table `name` with `rows` and return the stored data."""
        table = self.table(name, rows.schema, dated_by)
        table.overwrite(rows)
        return table.read()

    def load(self, name: str, schema: StructType) -> DataFrame:
        """Read the table saved as `name`. Unlike a layer, it must already exist."""
        table = self.table(name, schema)
        if not table.exists():
            raise FileNotFoundError(f"nothing has been saved at {table.path}")
        return table.read()

    def sink_table(self, name: str, schema: StructType) -> Table:
        """Return a table that a single stream appends to through Spark's native sink."""
        table_cls = DeltaTable if self._is_delta else Table
        return table_cls(self.spark, self.settings.path(name), schema)

    def memory(
        self, stream_name: str, name: str, schema: StructType
    ) -> BatchStateStore:
        """Return a stream's cross-batch state store, which shares its checkpoint's location and lifecycle."""
        return BatchStateStore(
            self.spark, f"{self.settings.checkpoint(stream_name)}/{name}", schema
        )

    @property
    def _is_delta(self) -> bool:
        return self.settings.table_format == "delta"
