"""Compaction of the small files produced by frequent streaming triggers."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.readings import event_date
from gaugelake.operators.skew import TASK_ROWS
from gaugelake.sources.staged import StagedTable, extract_path_segments

TARGET_FILE_BYTES = 256 * 1024 * 1024


class RowsChangedError(RuntimeError):
    """Raised when the compacted rows differ from the originals. The table is left unchanged."""


@dataclass(frozen=True)
class DayLayout:
    """File count and total size of one day partition."""

    files: int
    bytes: int


def get_file_layout(
    table: StagedTable, days: Collection[str] | None = None
) -> dict[str, DayLayout]:
    """Return the count and total size of the current data files per day, optionally limited to `days`."""
    return {
        day: DayLayout(
            sum(len(table.files.names(folder)) for folder in folders),
            sum(table.files.size(folder) for folder in folders),
        )
        for day, folders in table.folders().items()
        if days is None or day in days
    }


def compact(
    table: StagedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    days: Collection[str] | None = None,
    task_rows: int = TASK_ROWS,
) -> None:
    """Rewrite each partition in `days` (default: all) that has more files than `target_bytes` requires.

    The new files are read back and verified against the original rows before an atomic commit.
    Streams can keep appending to the table. Each task sorts a run of at most about `task_rows` rows,
    and larger files are concatenated from consecutive runs, so memory use is independent of file size.
    """
    if target_bytes <= 0:
        raise ValueError(f"target_bytes must be positive: {target_bytes}")
    layouts = get_file_layout(table, days)
    target_files = {
        day: math.ceil(layout.bytes / target_bytes) for day, layout in layouts.items()
    }
    target_files = {
        day: count for day, count in target_files.items() if count < layouts[day].files
    }
    if not target_files:
        return

    counts_df = table.read(target_files).groupBy(table.day()).count()
    row_counts = dict(counts_df.select(F.col("day").cast("string"), "count").collect())
    runs = {
        day: count * math.ceil(row_counts.get(day, 1) / count / task_rows)
        for day, count in target_files.items()
    }
    table.rewrite(
        list(target_files),
        partial(_repartition_by_time_range, table, runs),
        verify_same_rows,
        most_files=target_files,
    )


def verify_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise `RowsChangedError` unless the row counts and the sums of 64-bit row hashes match."""
    row_hash = F.xxhash64(*old.columns, *map(F.isnull, old.columns)).cast("decimal(20)")
    signed_df = old.withColumn("sign", F.lit(-1)).unionByName(
        new.withColumn("sign", F.lit(1))
    )
    count_diff, checksum_diff = signed_df.agg(
        F.sum("sign"), F.sum(F.col("sign") * row_hash)
    ).first()
    if count_diff or checksum_diff:
        raise RowsChangedError(
            f"the rewritten rows differ; their count changed by {count_diff}"
        )


def compact_silver(
    silver: StagedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact silver and return a summary per day and device, with file counts before and after."""
    layouts_before = get_file_layout(silver)
    compact(silver, target_bytes)
    day = F.col("event_date")
    file_counts = {
        name: _lookup_by_day(
            {key: layout.files for key, layout in layouts.items()}, day
        ).cast("long")
        for name, layouts in (
            ("files_before", layouts_before),
            ("files_after", get_file_layout(silver)),
        )
    }
    return (
        silver.read()
        .groupBy(event_date(), "device_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count_if("injected_anomaly").alias("anomaly_rows"),
        )
        .withColumns(file_counts)
    )


def _repartition_by_time_range(
    table: StagedTable, runs: dict[str, int], rows: DataFrame
) -> DataFrame:
    """Range-partition each day by time, one partition per run, so time filters can skip files."""
    single_run_days = [day for day, count in runs.items() if count == 1]
    # Break ties by source file and row index, so even duplicate rows are spread across partitions.
    salted_df = rows.withColumn(
        "origin", F.hash("_metadata.file_name", "_metadata.row_index")
    )
    partition_day = F.substring_index(extract_path_segments(2), "=", -1)
    partitioned_dfs = [
        salted_df.filter(partition_day == day).repartitionByRange(
            count, table.dated_by, "origin"
        )
        for day, count in runs.items()
        if count > 1
    ]
    if single_run_days:
        partition_id = _lookup_by_day(
            {day: index for index, day in enumerate(single_run_days)}, table.day()
        )
        single_run_df = rows.filter(partition_day.isin(single_run_days)).withColumn(
            "task", partition_id
        )
        partitioned_dfs.append(
            single_run_df.repartitionById(len(single_run_days), "task")
        )
    return reduce(
        lambda acc, df: acc.union(df),
        (df.select(*rows.columns) for df in partitioned_dfs),
    )


def _lookup_by_day(values_by_day: dict[str, int], day: Column) -> Column:
    entries = (F.lit(item) for pair in values_by_day.items() for item in pair)
    return F.element_at(F.create_map(*entries).cast("map<date,int>"), day)
