"""Tables backed by Spark data sources: plain Parquet and Delta Lake."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from gaugelake.functions.clock import utc_date
from gaugelake.schemas import TIMESTAMP, schema
from gaugelake.sources.files import HadoopFileSystem, escape_glob
from gaugelake.sources.workspace import cached

# Spark's `window` function returns the window bounds as a single struct.
_WINDOW_FIELD = StructField("window", schema(start=TIMESTAMP, end=TIMESTAMP))
_WINDOW_BOUNDS = {"window_start": "window.start", "window_end": "window.end"}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier, used to make table writes idempotent."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table: all `rows`, and a `recent` subset that includes the latest ones."""

    rows: DataFrame
    recent: DataFrame


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame of constants without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        *(columns[name].alias(name) for name in columns)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = {field.name: F.lit(None).cast(field.dataType) for field in schema}
    return create_single_row_df(spark, **null_columns).limit(0)


def create_literal_df(
    spark: SparkSession, records: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small number of JSON-serializable records."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), ArrayType(schema))
    return create_single_row_df(spark, records=parsed).select(F.inline("records"))


class Table:
    """A Parquet file or directory with a declared schema, used as an input or an append-only output."""

    format = "parquet"

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @cached_property
    def files(self) -> HadoopFileSystem:
        """The file system that holds the table."""
        return HadoopFileSystem(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether anything, even an empty batch, has been written."""
        return self.files.exists(self.path)

    def size(self) -> int:
        """Return the table size in bytes."""
        return self.files.size(self.path)

    def read(self) -> DataFrame:
        """Read the current rows. Later writes are not visible in the result."""
        return self._declared(
            self.spark.read.schema(self._stored_schema()).parquet(
                escape_glob(self.path)
            )
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot, empty if the table is missing. Any row may be the latest, so all are `recent`."""
        df = self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        return Snapshot(df, df)

    def read_stream(self, checkpoint: str | None = None) -> DataFrame:
        """Stream the existing rows as one initial batch, followed by all appended rows.

        `checkpoint` is the stream's checkpoint location, for tables that must record its starting position.
        """
        # The file streaming source requires a directory unless the path is a glob pattern.
        parent_dir, separator, name = escape_glob(self.path).rpartition("/")
        reader = self.spark.readStream.schema(self._stored_schema())
        is_file = self.files.names(self.path) == [name]
        return self._declared(
            reader.parquet(
                parent_dir + separator + (f"{{{name}}}" if is_file else name)
            )
        )

    def _stored_schema(self) -> StructType:
        """Return the declared schema, with the bounds as a `window` struct if the files store them that way.

        Spark reads a missing column as nulls, so a windowed table that lacks one raises an error
        instead of appearing to have no windows.
        """
        if not _WINDOW_BOUNDS.keys() <= set(self.schema.names) or not self.files.names(
            self.path
        ):
            return self.schema
        stored_columns = self.spark.read.parquet(escape_glob(self.path)).columns
        fields = list(self.schema)
        if "window" in stored_columns and "window_end" not in stored_columns:
            fields = [
                *(field for field in fields if field.name not in _WINDOW_BOUNDS),
                _WINDOW_FIELD,
            ]
        if missing := [
            field.name for field in fields if field.name not in stored_columns
        ]:
            raise ValueError(f"{self.path} lacks the columns {missing}")
        return StructType(fields)

    def _declared(self, df: DataFrame) -> DataFrame:
        is_nested = "window" in df.columns and "window_end" not in df.columns
        bounds = (
            {name: F.col(source) for name, source in _WINDOW_BOUNDS.items()}
            if is_nested
            else {}
        )
        return df.withColumns(bounds).select(*self.schema.names)


class DatePartitionedTable(Table):
    """A table that can be overwritten in full or by partition: the UTC date of the non-null `dated_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.dated_by = dated_by

    def create(self) -> None:
        """Initialize the table if its format requires it, so a writer and a reader do not race to create it."""

    def remove_own_outdated(self) -> None:
        """Delete long-superseded files written by this instance, unless the format has its own cleanup."""

    def day(self) -> Column:
        """Return the partition column expression. A table without `dated_by` has a single partition."""
        return (utc_date(self.dated_by) if self.dated_by else F.lit("undated")).alias(
            "day"
        )

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`, at most one per calendar day."""
        days_df = df.select(self.day()).distinct()
        return sorted(
            day for (day,) in days_df.select(F.col("day").cast("string")).collect()
        )

    def _writer(self, df: DataFrame, in_time_order: bool = False) -> DataFrameWriter:
        df = df.select(*self.schema.names, self.day())
        if in_time_order and self.dated_by:
            df = df.sortWithinPartitions("day", self.dated_by)
        return df.write.format(self.format).partitionBy("day")


class DeltaTable(DatePartitionedTable):
    """A Delta Lake table. Requires the packages from `gaugelake.session.get_connector_packages`."""

    format = "delta"

    @property
    def _name(self) -> str:
        return "delta.`" + self.files.qualified(self.path).replace("`", "``") + "`"

    def exists(self) -> bool:
        return self.files.exists(f"{self.path}/_delta_log")

    def create(self) -> None:
        if not self.exists():
            self._save(create_empty_df(self.spark, self.schema), "ignore", None)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally filtered to `days`. Later writes are not visible in the result."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        version = (
            self.spark.sql(f"DESCRIBE HISTORY {self._name} LIMIT 1").first().version
        )
        return self._load(days, versionAsOf=version)

    def read_stream(self, checkpoint: str | None = None) -> DataFrame:
        """Stream the existing rows, then appended rows. Compactions and rebuilds do not re-emit rows."""
        self.create()
        reader = self.spark.readStream.format(self.format).options(
            skipChangeCommits=True
        )
        return self._declared(reader.load(self.path))

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows to the table."""
        self._save(df, "append", batch)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        self._save(df, "overwrite", None)

    def rewrite(
        self, days: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the `days` partitions with the result of applying `transform` to their rows.

        The rows are read within the write transaction, so Delta Lake detects concurrent writes.
        """
        if days:
            self.create()
            writer = self._writer(transform(self._load(days)), in_time_order=True)
            writer.option("replaceWhere", _build_in_predicate("day", days)).mode(
                "overwrite"
            ).save(self.path)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        """Upsert `df` into the table on `keys`. Merging the same batch again is idempotent."""
        self.create()
        with cached(df):
            if days := self.days_of(df):
                key_condition = " AND ".join(
                    f"kept.{key} <=> changed.{key}" for key in keys
                )
                df.sparkSession.sql(
                    f"MERGE INTO {self._name} AS kept USING {{changed}} AS changed "
                    f"ON {_build_in_predicate('kept.day', days)} AND {key_condition} "
                    "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
                    changed=df.select(*self.schema.names, self.day()),
                )

    def optimize(self, days: Collection[str] | None = None) -> None:
        """Compact small files to Delta Lake's target file size, optionally only for `days`."""
        where_clause = f" WHERE {_build_in_predicate('day', days)}" if days else ""
        self.spark.sql(f"OPTIMIZE {self._name}{where_clause}")

    def _load(self, days: Collection[str] | None, **options: int) -> DataFrame:
        df = self.spark.read.load(self.path, self.format, **options)
        if days is not None:
            df = df.filter(F.col("day").isin(list(days)))
        return self._declared(df)

    def _save(self, df: DataFrame, mode: str, batch: MicroBatch | None) -> None:
        txn_options = (
            {"txnAppId": batch.stream_id, "txnVersion": batch.number} if batch else {}
        )
        self._writer(df).options(**txn_options).mode(mode).save(self.path)


def _build_in_predicate(column: str, days: Collection[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, days))})"
