"""End-to-end tests that operate a deployment through the CLI."""

import json

import pytest

from gaugelake import cli, commands
from gaugelake.config import AVAILABLE_NOW_TRIGGER
from gaugelake.jobs import dashboard
from gaugelake.models import clusters
from gaugelake.operators.messages import to_silver
from gaugelake.operators.windows import to_gold
from gaugelake.plans.catalog import PLANS
from gaugelake.schemas import ALERTS, SILVER_WITH_OFFSETS
from tests.awkward import DAY
from tests.support import assert_rows_equal, at, make_df, reading, collect_rows


@pytest.fixture
def run(spark, lake, data_dirs, monkeypatch, capsys):
    """Run a CLI command on `lake` with the edge-case topic and reference tables, and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.setenv("LAKE_ROOT", lake.settings.lake_root)
    monkeypatch.setenv("TOPIC_FOLDER", f"{data_dirs['awkward']}/topic_messages.parquet")
    for name in ("devices", "incidents"):
        monkeypatch.setenv(
            f"{name.upper()}_PATH", f"{data_dirs['awkward']}/{name}.parquet"
        )

    def run_command(*args: str, status: int = 0) -> str:
        assert cli.main([*args, "--trigger", AVAILABLE_NOW_TRIGGER]) == status
        return capsys.readouterr().out

    return run_command


def test_stream_failure_returns_nonzero_exit_code(run, crash_after_commit):
    crash_after_commit("bronze")
    run("medallion", status=1)


def test_maintenance_commands_rebuild_lake_from_topic(run, spark, lake, tmp_path):
    run("catch-up")
    run("reprocess")
    silver_rows = collect_rows(lake.silver.read())
    gold_rows = collect_rows(lake.gold.read())

    run("drop-repeats")
    run("merge-late")
    run("backfill", "--days", "2024-03-07")
    run("compact", "silver")
    run("compact", "gold", "--days", "2024-03-07")
    assert_rows_equal(lake.silver.read(), silver_rows)
    assert_rows_equal(lake.gold.read(), gold_rows)

    run("replay", "--since", "2000-01-01T00:00", "--into", "again")
    assert_rows_equal(
        [
            row[:6]
            for row in collect_rows(
                lake.table("again_silver", SILVER_WITH_OFFSETS).read()
            )
        ],
        silver_rows,
    )
    run("replay", "--offsets", '{"readings": {"9": 0}}')
    run("stream", "dead_letters")
    run("rollups")
    assert "previous_severity" in run("reflag", "--z-threshold", "40")
    assert "cluster_id" in run("train", clusters.NAME)
    assert "cluster_id" in run("score", clusters.NAME, "--days", "2024-03-07")

    run("publish", "--days", "2024-03-07", "--topic-folder", str(tmp_path / "again"))
    assert spark.read.parquet(str(tmp_path / "again")).count() == sum(
        row[1].day == 7 for row in silver_rows
    )

    run("redrive", "--into-silver")
    assert ("a,b",) in collect_rows(lake.silver.read(), "device_id")


def test_bronze_stream_resumes_from_catch_up_offsets(run, lake):
    offsets = json.loads(run("catch-up"))
    initial_count = lake.bronze.read().count()
    offsets["readings"]["2"] -= 1
    del offsets["readings"]["9"]
    run("stream", "bronze", "--starting-offsets", json.dumps(offsets))
    assert lake.bronze.read().count() == initial_count + 2


def test_multi_commit_backlog_is_processed_in_one_batch_without_data_loss(
    run, lake, data_dirs
):
    run("catch-up")
    run(
        "import-bronze",
        f"{data_dirs['awkward']}/bronze_messages.parquet",
        "--source-format",
        "parquet",
    )
    run("stream", "silver")
    assert_rows_equal(lake.silver.read(), collect_rows(to_silver(lake.bronze.read())))


def test_dashboard_refresh_overwrites_feeds_with_full_snapshot(
    run, spark, lake, tmp_path
):
    readings = [
        reading(at(minute), device=f"d{i}") for i in range(25) for minute in (0, DAY)
    ]
    lake.gold.append(to_gold(make_df(spark, readings)))
    run(
        "dashboard",
        "--refreshes",
        "2",
        "--dashboard-refresh-seconds",
        "0",
        "--output",
        str(tmp_path),
    )

    snapshot = dashboard.load_snapshot(lake.gold)
    for name, expected_count in zip(dashboard.FEED_NAMES, (1, 25, 50)):
        written_rows = collect_rows(
            lake.table_at(f"{tmp_path}/{name}", getattr(snapshot, name).schema).read()
        )
        assert len(written_rows) == expected_count
        assert_rows_equal(getattr(snapshot, name), written_rows)


def test_query_uses_thresholds_from_settings(run, spark, data_dirs, tmp_path):
    output_path = str(tmp_path / "sweep")
    options = [
        "--data-dir",
        data_dirs["awkward"],
        "--output",
        output_path,
        "--candidate-thresholds",
        "1.5,6",
    ]
    run("query", "threshold_sweep", *options)
    assert sorted(collect_rows(spark.read.parquet(output_path), "z_threshold")) == [
        (1.5,),
        (6.0,),
    ]


def test_query_reads_live_tables(run):
    run("catch-up")
    assert "missing_count" in run("query", "offset_gap_audit")


def test_list_and_help_do_not_require_spark_session(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    assert "catch-up" in cli.build_parser().format_help()


def test_rejects_multiple_streams_writing_to_gold(lake):
    with pytest.raises(ValueError, match="choose one"):
        commands.stream(lake, ["gold", "fused"])
