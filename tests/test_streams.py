"""Tests for streams across micro-batches, restarts and crashes. The malformed payloads are synthetic test data."""

from datetime import UTC, datetime
from statistics import fmean, stdev

import pytest

from gaugelake.jobs.compaction import compact
from gaugelake.plans import layers as layer_plans
from gaugelake.schemas import ALERTS, BRONZE, INCIDENTS, SILVER, TOPIC
from gaugelake.sources import datasets
from gaugelake.streaming import layers
from tests.support import (
    at,
    make_df,
    make_message,
    make_payload,
    reading,
    collect_rows,
    window,
)


def to_micros(time: datetime) -> int:
    return int(time.timestamp() * 1e6)


def batches(spark, schema, *row_batches):
    return [make_df(spark, rows, schema) for rows in row_batches]


def restart_stream(start_stream, schema, lake):
    """Restart a stream from its checkpoint with no new input."""
    with start_stream(lake.table("inbox", schema).read_stream(), lake) as stream:
        stream.catch_up()
    return stream


def sent(*readings: tuple, offset: int) -> list[tuple]:
    return [
        make_message(make_payload(row), offset + index)
        for index, row in enumerate(readings)
    ]


CLOCK_RESET_TIMES = [
    datetime(1969, 12, 31, 23, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
]
CLOCK_RESET_READINGS = [*map(reading, CLOCK_RESET_TIMES), reading(at())]


def test_gold_does_not_reprocess_rows_after_silver_compaction(spark, lake):
    for minute in (0, 0.5):
        lake.silver.append(make_df(spark, [reading(at(minute))]))
    with layers.start_gold(lake.silver.read_stream(), lake) as gold_stream:
        gold_stream.catch_up()
        compact(lake.silver)
        lake.silver.append(make_df(spark, [reading(at(9))]))
        gold_stream.catch_up()
    assert lake.silver.rewrites() == 1
    assert collect_rows(lake.gold.read(), "reading_count") == [(2,)]


TWO_MINUTES_OF_READINGS = [
    reading(at(0, second), 50 + second % 2) for second in range(120)
]


def test_progress_report_row_counts_reconcile(spark, data_dirs):
    report_df = layer_plans.stream_progress_report(spark, data_dirs["awkward"])
    totals = {row.stream: row for row in report_df.groupBy("stream").sum().collect()}
    message_count = datasets.read(spark, data_dirs["awkward"], "topic_messages").count()

    assert (
        totals["bronze"]["sum(input_rows)"]
        == totals["bronze"]["sum(output_rows)"]
        == message_count
    )
    assert totals["silver"]["sum(input_rows)"] == message_count
    assert (
        totals["silver"]["sum(output_rows)"]
        == totals["gold"]["sum(input_rows)"]
        < message_count
    )
    assert (
        totals["silver"]["sum(late_rows)"] > 0
        and totals["gold"]["sum(state_bytes)"] > 0
    )
    first_batch = report_df.filter("stream = 'bronze' AND batch_id = 0").first()
    assert first_batch.input_rows + first_batch.backlog_rows == message_count
