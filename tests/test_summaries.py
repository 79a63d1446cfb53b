"""Check aggregations that have no reference SQL against pure-Python implementations."""

import random
import statistics
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugelake.functions import moments
from gaugelake.operators.delivery import PARTITION_COUNTS
from gaugelake.operators.readings import window_start
from gaugelake.plans import audits
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    group_rows,
    reading,
    collect_rows,
)


def test_merged_minute_summaries_match_overall_statistics(spark):
    rng = random.Random(3)
    values_by_device = {
        "large and steady": [1e6 + rng.random() for _ in range(90)],
        "stepping": [index // 20 + rng.random() for index in range(90)],
        "frozen": [0.1] * 90,
        "lone": [7.0],
    }
    rows = [
        reading(at(0, index**1.4), value, device=device)
        for device, values in values_by_device.items()
        for index, value in enumerate(values)
    ]
    merged_df = (
        make_df(spark, rows)
        .groupBy("device_id", window_start())
        .agg(*moments.aggregate_readings())
        .groupBy("device_id")
        .agg(*moments.merge_summaries())
        .select(
            "device_id",
            "count",
            "temperature_c_mean",
            moments.sample_stddev("temperature_c").alias("std"),
        )
    )
    expected = [
        (
            device,
            len(values),
            statistics.fmean(values),
            statistics.stdev(values) if values[1:] else None,
        )
        for device, values in values_by_device.items()
    ]
    assert_rows_equal(merged_df, expected)
    assert collect_rows(merged_df.filter(F.col("std") == 0), "device_id") == [
        ("frozen",)
    ]


@pytest.mark.parametrize("kind", ["fleet", "awkward", "empty"])
def test_partition_count_sweep_matches_reference(spark, data_dirs, kind):
    messages = collect_rows(
        pq.read_table(f"{data_dirs[kind]}/topic_messages.parquet"), "topic", "msg_key"
    )
    expected = []
    for topic, keyed_messages in group_rows(
        (row for row in messages if row[1]), lambda row: row[0]
    ).items():
        for num_partitions in PARTITION_COUNTS:
            partition_sizes = Counter(
                zlib.crc32(key) % num_partitions for _, key in keyed_messages
            )
            max_share = max(partition_sizes.values()) / len(keyed_messages)
            expected.append(
                (
                    topic,
                    num_partitions,
                    num_partitions - len(partition_sizes),
                    max(partition_sizes.values()),
                    max_share,
                    max_share * num_partitions,
                )
            )
    assert_rows_equal(audits.partition_count_sweep(spark, data_dirs[kind]), expected)
