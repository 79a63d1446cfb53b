"""Tests for table storage: atomic commits and idempotent batch writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugelake.schemas import READING_KEY, SILVER
from gaugelake.sources import datasets, workspace
from gaugelake.sources.files import HadoopFileSystem
from gaugelake.sources.staged import ConcurrentWriteError, StagedTable
from gaugelake.sources.tables import MicroBatch, Table
from tests.awkward import DAY
from tests.support import make_arrow_table, assert_rows_equal, at, make_df, reading

MONDAY = reading(at(1))
TUESDAY = reading(at(DAY + 1))


def reopen_table(table: StagedTable) -> StagedTable:
    return StagedTable(table.spark, table.path, table.schema, table.dated_by)


def test_missing_table_reads_as_empty(lake):
    assert not lake.silver.exists()
    assert lake.silver.read().isEmpty() and lake.silver.read().schema == SILVER


def test_append_is_idempotent_per_batch(spark, lake):
    df = make_df(spark, [MONDAY])
    for table, batch in (
        (lake.silver, MicroBatch("a", 0)),
        (reopen_table(lake.silver), MicroBatch("a", 0)),
    ):
        table.append(df, batch)
    lake.silver.append(df, MicroBatch("b", 0))
    assert_rows_equal(lake.silver.read(), [MONDAY, MONDAY])


def test_reads_have_snapshot_isolation(spark, lake):
    lake.silver.append(make_df(spark, [MONDAY]))
    snapshot_df = lake.silver.read()
    lake.silver.overwrite(make_df(spark, [TUESDAY]))
    assert_rows_equal(snapshot_df, [MONDAY])
    assert_rows_equal(reopen_table(lake.silver).read(), [TUESDAY])


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.silver.append(make_df(spark, [MONDAY, TUESDAY]))
    failing_expr = F.when(
        F.col("event_time") > F.lit(at(DAY)), F.raise_error("disk full")
    ).otherwise(0.0)
    with pytest.raises(Exception, match="disk full"):
        lake.silver.overwrite(
            lake.silver.read().withColumn("pressure_psi", failing_expr)
        )
    assert_rows_equal(reopen_table(lake.silver).read(), [MONDAY, TUESDAY])


def test_rewrite_affects_only_target_partitions(spark, lake):
    lake.silver.append(make_df(spark, [MONDAY, TUESDAY]))
    tuesday_dirs = lake.silver.folders()["2024-03-05"]
    lake.silver.rewrite(["2024-03-04"], lambda existing_df: existing_df.limit(0))
    assert lake.silver.folders()["2024-03-05"] == tuesday_dirs
    assert_rows_equal(lake.silver.read(), [TUESDAY])

    with pytest.raises(ValueError, match="outside the rewrite"):
        lake.silver.rewrite(
            ["2024-03-04"], lambda _existing_df: make_df(spark, [TUESDAY])
        )


def test_rewrite_preserves_concurrent_appends(spark, lake):
    lake.silver.append(make_df(spark, [MONDAY, MONDAY]))
    appended_row = reading(at(2))

    def deduplicate_with_concurrent_append(existing_df):
        reopen_table(lake.silver).append(make_df(spark, [appended_row, TUESDAY]))
        return existing_df.distinct()

    lake.silver.rewrite(["2024-03-04"], deduplicate_with_concurrent_append)
    assert_rows_equal(reopen_table(lake.silver).read(), [MONDAY, appended_row, TUESDAY])
    lake.silver.rewrite(["2024-03-04"], lambda existing_df: existing_df)
    assert_rows_equal(reopen_table(lake.silver).read(), [MONDAY, appended_row, TUESDAY])


def test_rewrite_fails_when_concurrent_rewrite_commits_first(spark, lake):
    lake.silver.append(make_df(spark, [MONDAY, TUESDAY]))

    def simulate_concurrent_rewrite(existing_df):
        reopen_table(lake.silver).rewrite(["2024-03-04"], lambda df: df.union(df))
        return existing_df

    with pytest.raises(ConcurrentWriteError):
        lake.silver.rewrite(["2024-03-04"], simulate_concurrent_rewrite)
    assert_rows_equal(lake.silver.read(), [MONDAY, MONDAY, TUESDAY])


def test_reads_and_writes_skip_listing_batches_recorded_by_rewrite(
    spark, lake, monkeypatch
):
    for batch_id in range(3):
        lake.silver.append(make_df(spark, [MONDAY]), MicroBatch("a", batch_id))
    lake.silver.rewrite(["2024-03-04"], lambda existing_df: existing_df)
    glob_patterns = []
    original_matching = HadoopFileSystem.matching
    monkeypatch.setattr(
        HadoopFileSystem,
        "matching",
        lambda fs, pattern: glob_patterns.append(pattern)
        or original_matching(fs, pattern),
    )

    for batch_id in (2, 3):
        reopen_table(lake.silver).append(
            make_df(spark, [TUESDAY]), MicroBatch("a", batch_id)
        )
    assert not glob_patterns
    assert_rows_equal(reopen_table(lake.silver).read(), [MONDAY] * 3 + [TUESDAY])
    assert [pattern.partition("/added/")[2] for pattern in glob_patterns] == [
        "a/{3}/day=*"
    ]


def test_superseded_directories_are_safe_to_delete(spark, lake):
    lake.silver.append(make_df(spark, [MONDAY, TUESDAY]))
    for _ in range(2):
        lake.silver.rewrite(["2024-03-04"], lambda existing_df: existing_df)
    assert len(lake.silver.superseded()) == 2
    for directory in lake.silver.superseded():
        shutil.rmtree(urlparse(directory).path)
    assert_rows_equal(reopen_table(lake.silver).read(), [MONDAY, TUESDAY])


def test_external_parquet_directory_is_read_only(spark, lake, tmp_path):
    export_dir = tmp_path / "export [1]"
    export_dir.mkdir()
    pq.write_table(make_arrow_table([MONDAY], SILVER), export_dir / "part.parquet")
    external_lake = lake.with_settings(silver_path=str(export_dir))

    assert type(datasets.table(spark, external_lake, "sensor_readings")) is Table
    assert_rows_equal(datasets.read(spark, external_lake, "sensor_readings"), [MONDAY])
    with pytest.raises(ValueError, match="not written through staging"):
        external_lake.silver.append(make_df(spark, [TUESDAY]))


def test_upsert_keeps_latest_row_and_writer_removes_only_its_own_stale_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gaugelake.sources.staged._GRACE_REWRITES", 1)
    table = StagedTable(spark, str(tmp_path / "keyed [1]"), SILVER, "event_time")
    reopen_table(table).upsert(
        make_df(spark, [MONDAY, TUESDAY]), READING_KEY, MicroBatch("a", 0)
    )
    for batch_id in (1, 2, 3, 4, 2):
        table.upsert(
            make_df(spark, [reading(at(1), batch_id)]),
            READING_KEY,
            MicroBatch("a", batch_id),
        )
        table.remove_own_outdated()

    assert_rows_equal(table.read(), [reading(at(1), 4), TUESDAY])
    assert [Path(directory).parent.name for directory in table.superseded()] == [
        "1",
        "4",
    ]


def test_state_store_handles_batch_replay_and_prunes_old_versions(spark, lake):
    for batch_ids in ([0, 1], [1, 2, 3, 4, 5]):
        state_store = lake.memory("trial", "seen", SILVER)
        for batch_id in batch_ids:
            batch = MicroBatch("a", batch_id)
            state_store.keep(
                state_store.before(batch).union(
                    make_df(spark, [reading(at(batch_id))])
                ),
                batch,
            )
    assert_rows_equal(
        state_store.read(), [reading(at(batch_id)) for batch_id in range(6)]
    )
    # The second run must not delete directories written by the first run.
    assert sorted(
        directory.name for directory in Path(state_store.path).glob("[0-9]")
    ) == ["0", "1", "4", "5"]


def test_temp_paths_are_under_shared_root(spark):
    shared_root = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    first_path, second_path = (
        workspace.new_temp_path(spark, "trial") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(shared_root)
    assert shared_root in spark.sparkContext.getCheckpointDir()


def test_cleanup_context_removes_only_its_own_temp_directories(spark):
    def input_files_exist(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = workspace.store(make_df(spark, [MONDAY]))
    with workspace.tidied(spark):
        inner_df = workspace.store(outer_df)
        assert_rows_equal(inner_df, [MONDAY])
    assert input_files_exist(outer_df) and not input_files_exist(inner_df)


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_root(cluster_session)
