"""Test data builders and result assertions with floating-point tolerance."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake.schemas import SILVER
from gaugelake.sources.datasets import SCHEMAS

NAN, INF = math.nan, math.inf
BASE_TIME = datetime(2024, 3, 4, tzinfo=UTC)


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "4g",
        # Test inputs are tiny, so prefer fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


def at(minutes: float = 0, seconds: float = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from BASE_TIME."""
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def reading(
    time: datetime, temp=50.0, vib=1.0, pressure=100.0, device="a", label=False
) -> tuple:
    """Build a silver row for a sensor reading."""
    return (device, time, float(temp), float(vib), float(pressure), label)


def make_payload(row: tuple, **overrides) -> str:
    """Serialize a silver row as a device's JSON payload, applying any field overrides."""
    fields = dict(zip(SILVER.names, row)) | {"event_time": row[1].isoformat()}
    return json.dumps(fields | overrides)


def make_message(
    payload: str | None,
    offset: int,
    arrival_time: datetime = BASE_TIME,
    key="a",
    partition=0,
) -> tuple:
    """Build a bronze row for a raw message."""
    return (key, payload, "readings", partition, offset, arrival_time)


def encoded(row: tuple) -> tuple:
    """Convert a bronze row to a topic record by encoding its key and value as bytes."""
    return (
        *(field.encode() if isinstance(field, str) else field for field in row[:2]),
        *row[2:],
    )


def window(
    minute: float, severity: str, device="a", stats=(50.0, 1.0, 1.0, 0.1)
) -> tuple:
    """Build a stored alert row for a one-minute window."""
    return (at(minute), at(minute + 1), device, *stats, False, False, severity)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType = SILVER
) -> DataFrame:
    """Build a DataFrame from rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    arrays = (table[name] for name in columns or table.column_names)
    utc_arrays = (
        arr.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(arr.type) else arr
        for arr in arrays
    )
    return list(zip(*(column.to_pylist() for column in utc_arrays)))


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in data_dir."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def read_usable_rows(data_dir: Path | str) -> list[tuple]:
    """Read the distinct silver rows with finite measurements, sorted by device and time."""
    rows = collect_rows(pq.read_table(f"{data_dir}/sensor_readings.parquet"))
    return sorted(
        {row for row in rows if all(map(math.isfinite, row[2:5]))},
        key=lambda row: row[:2],
    )


def group_rows(rows: Iterable, key: Callable) -> dict:
    """Group rows into lists by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def truncate_to_minute(time: datetime) -> datetime:
    """Truncate a timestamp to the start of its minute."""
    return time.replace(second=0, microsecond=0)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a 1e-9 relative or absolute tolerance for floats."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_order
    )
    expected_rows = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[:5]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def _order(row: tuple) -> tuple:
    exact_keys = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, [value is None for value in row], float_keys


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
