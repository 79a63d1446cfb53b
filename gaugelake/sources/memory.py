"""State persisted between micro-batches, separate from Spark's built-in state store."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugelake.sources.files import HadoopFileSystem
from gaugelake.sources.tables import MicroBatch, Table, create_empty_df


class BatchStateStore:
    """Stores one Parquet directory per batch. Each batch reads the previous state, so retries are safe.

    Only the last two directories are needed. Older ones are deleted if this run wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)
        self._written: list[str] = []

    def read(self) -> DataFrame:
        """Read the state saved by the latest batch."""
        return self._left_by(max(map(int, self._files.names(self.path)), default=-1))

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the previous batch's state, or an empty DataFrame for the first batch."""
        return self._left_by(batch.number - 1)

    def keep(self, state_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Save `state_df` for the next batch and return the stored state. Every batch must call this."""
        batch_dir = f"{self.path}/{batch.number}"
        if not self._files.exists(batch_dir):
            staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
            state_df.select(*self.schema.names).write.parquet(staging_dir)
            if self._files.claim(staging_dir, batch_dir):
                self._written.append(batch_dir)
        while len(self._written) > 2:
            self._files.remove(self._written.pop(0))
        return self._left_by(batch.number)

    def _left_by(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return create_empty_df(self.spark, self.schema)
        return Table(self.spark, f"{self.path}/{batch_id}", self.schema).read()
