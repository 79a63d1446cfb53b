"""Tests for payload parsing and serialization. The malformed payloads are synthetic test data."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.payload import split_standard_payload
from gaugelake.functions.text import decode_utf8
from gaugelake.operators import messages
from gaugelake.operators.repairs import recover_readings
from gaugelake.schemas import BRONZE, SILVER, TOPIC
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    make_df,
    make_message,
    make_payload,
    reading,
    collect_rows,
)

GOOD = reading(at(1, 2, 345678), 51.27, 1.043, 98.4)

# Map the raw JSON text of a field to its expected parsed value.
DEVICE_IDS = {
    '"a"': "a",
    '""': "",
    '" a "': " a ",
    r'"gerät \"7\" \\"': 'gerät "7" \\',
    "7": "7",
    "true": "true",
    '{"unit":"b"}': '{"unit":"b"}',
    "null": None,
}
EVENT_TIMES = {
    '"2024-03-04T00:01:02.345678+00:00"': at(1, 2, 345678),
    '"2024-03-04T00:01:02.345678999Z"': at(1, 2, 345678),
    '"2024-03-04T05:31:02+05:30"': at(1, 2),
    '"2024-03-03T19:01:02-0500"': at(1, 2),
    '"2024-03-04 00:01:02.5"': at(1, 2.5),
    '"2024-03-04T00:01"': at(1),
    "1709510462": at(1, 2),
    "0": datetime(1970, 1, 1, tzinfo=UTC),
    '"1709510462"': None,
    "1709510462.5": None,
    "99999999999999999999": None,
    '"2024-02-30T00:00:00Z"': None,
    '"2024-03-04"': None,
    '"12:30:00"': None,
    '"yesterday"': None,
    "true": None,
}
MEASUREMENTS = {
    "42.5": 42.5,
    "-3": -3.0,
    "1e3": 1000.0,
    '"42.5"': 42.5,
    '" 42.5 "': 42.5,
    '"42.5d"': 42.5,
    '"4.25e+1f"': 42.5,
    '"1e400"': INF,
    '"NaN"': NAN,
    '"-Infinity"': -INF,
    '"inf"': INF,
    "NaN": None,
    '"-NaN"': None,
    '"+NaN"': None,
    "Infinity": None,
    "-Infinity": None,
    '"not_a_number"': None,
    '"0x10"': None,
    '"0x1p3"': None,
    '"42,5"': None,
    '""': None,
    "true": None,
    "[1]": None,
    '{"raw": 1}': None,
    "null": None,
}
LABELS = {
    "true": True,
    "false": False,
    "null": None,
    '"true"': None,
    "1": None,
    '"yes"': None,
}


def make_bronze_df(spark, payloads):
    return make_df(
        spark,
        [make_message(payload, offset) for offset, payload in enumerate(payloads)],
        BRONZE,
    )


def make_payload_with_raw_field(field: str, json_text: str) -> str:
    return make_payload(GOOD, **{field: "PLACE"}).replace('"PLACE"', json_text)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fields_are_parsed_independently(spark, ansi):
    cases = {
        "device_id": DEVICE_IDS,
        "event_time": EVENT_TIMES,
        "temperature_c": MEASUREMENTS,
        "pressure_psi": MEASUREMENTS,
        "injected_anomaly": LABELS,
    }
    payloads = [
        make_payload_with_raw_field(field, text)
        for field, values in cases.items()
        for text in values
    ]
    expected = [
        (dict(zip(SILVER.names, GOOD)) | {field: value}).values()
        for field, values in cases.items()
        for value in values.values()
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parsed_df = messages.parse_payloads(make_bronze_df(session, payloads)).select(
        "kafka_offset", *SILVER.names
    )
    assert_rows_equal(
        parsed_df, [(offset, *row) for offset, row in enumerate(expected)]
    )


def test_reject_reason_is_first_failed_check(spark):
    valid_payload = make_payload(GOOD)
    expected_reasons = {
        None: "empty_payload",
        " \t\r\n": "empty_payload",
        "not json": "malformed_json",
        "5": "malformed_json",
        valid_payload[:-1]: "malformed_json",
        valid_payload + "}": "malformed_json",
        f"{valid_payload} {valid_payload}": "malformed_json",
        f'{valid_payload},{{"end":1}}]}}': "malformed_json",
        f"[{valid_payload}]": "malformed_json",
        valid_payload.replace('"', "'"): "malformed_json",
        valid_payload.replace("51.27", "051.27"): "malformed_json",
        valid_payload.replace('"a"', '"a\tb"'): "malformed_json",
        "{}": "missing_device_id",
        valid_payload.replace("device_id", "DEVICE_ID"): "missing_device_id",
        make_payload(GOOD, event_time=None, temperature_c=None): "bad_event_time",
        valid_payload[:-1] + ', "temperature_c": "hot"}': "bad_temperature",
        make_payload(GOOD, vibration_mm_s=NAN): "bad_vibration",
        make_payload(GOOD, pressure_psi="1,5"): "bad_pressure",
        f" {valid_payload}\n": None,
        make_payload(
            GOOD, device_id="", injected_anomaly="maybe", firmware={"device_id": None}
        ): None,
    }
    validated_df = messages.with_reject_reason(make_bronze_df(spark, expected_reasons))
    assert (
        dict(collect_rows(validated_df, "raw_payload", "reject_reason"))
        == expected_reasons
    )


def test_standard_layout_fast_path_matches_json_parser(spark):
    """A leading space leaves the JSON unchanged but bypasses the standard-layout fast path."""
    rng = random.Random(3)
    payloads = []
    for _ in range(2000):
        event_time = at(
            rng.randrange(5000), micros=rng.choice([0, rng.randrange(10**6)])
        )
        signals = (round(rng.uniform(-500, 500), rng.randrange(12)) for _ in range(3))
        row = reading(
            event_time,
            *signals,
            rng.choice(["a", "", "x, y: }", "ü"]),
            rng.choice([True, None]),
        )
        separators = rng.choice([(", ", ": "), (",", ":")])
        payload = json.dumps(
            json.loads(make_payload(row)), separators=separators, ensure_ascii=False
        )
        mutation_index = rng.randrange(2 * len(payload))
        payloads.append(
            payload[:mutation_index]
            + rng.choice('09-.e"\\ ,:}Z')
            + payload[mutation_index + 1 :]
        )
        payloads.append(payload)

    def parse_rows(variants):
        return collect_rows(
            messages.parse_payloads(make_bronze_df(spark, variants)),
            "kafka_offset",
            "is_object",
            *SILVER.names,
        )

    standard_df = make_bronze_df(spark, payloads).filter(
        F.isnotnull(split_standard_payload(F.col("raw_payload")))
    )
    assert standard_df.count() > len(payloads) / 2
    assert_rows_equal(
        parse_rows(payloads), parse_rows([" " + payload for payload in payloads])
    )


def test_payload_serialization_round_trips(spark):
    rows = [
        GOOD,
        reading(at(), NAN, INF, -INF, 'quote " slash \\ tab \t gerät \U0001f4a7', None),
        reading(
            datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC),
            1e-300,
            1e300,
            0.1 + 0.2,
            "",
            True,
        ),
    ]
    serialized_df = messages.with_kafka_message(make_df(spark, rows)).select(
        decode_utf8("msg_value").alias("raw_payload")
    )
    assert all(
        list(json.loads(payload)) == SILVER.names
        for (payload,) in collect_rows(serialized_df)
    )
    assert sorted(
        map(
            repr,
            collect_rows(messages.parse_payloads(serialized_df), *SILVER.names[2:5]),
        )
    ) == sorted(repr(row[2:5]) for row in rows)
    assert_rows_equal(
        messages.parse_payloads(serialized_df).select(*SILVER.names), rows
    )


def test_bronze_decodes_arbitrary_bytes(spark):
    topic_df = make_df(
        spark,
        [
            make_message(b"lost \xff", 0, key=None),
            make_message(b"", 1, key="ü".encode()),
        ],
        TOPIC,
    )
    assert_rows_equal(
        messages.to_bronze(topic_df),
        [make_message("lost �", 0, key=None), make_message("", 1, key="ü")],
    )


def test_deduplication_keeps_earliest_delivery_regardless_of_partitioning(spark):
    bronze_df = make_df(
        spark,
        [
            make_message(make_payload(GOOD, temperature_c=1), 0, at(9)),
            make_message(make_payload(GOOD, temperature_c=2), 5, at(8), partition=1),
            make_message(make_payload(GOOD, temperature_c=3), 7, at(8)),
            make_message(make_payload(GOOD, temperature_c=4), 8, at(8)),
            make_message(make_payload(GOOD, temperature_c="bad"), 1, at(2)),
        ],
        BRONZE,
    )
    for num_partitions in (1, 8):
        assert collect_rows(
            messages.to_silver(bronze_df.repartition(num_partitions)), "temperature_c"
        ) == [(3.0,)]


def test_recovers_readings_with_known_firmware_faults(spark):
    valid_payload = make_payload(GOOD)
    decimal_comma_payload = make_payload(GOOD, device_id="A,b", temperature_c="51,27")
    uppercase_key_payload = valid_payload.replace("device_id", "DEVICE_ID")
    rejected_df = make_bronze_df(
        spark,
        [
            f"[{valid_payload}, 5, {decimal_comma_payload}, [{valid_payload}]]",
            uppercase_key_payload,
            f"[{valid_payload}",
            "{}",
            None,
        ],
    )
    recovered_df = recover_readings(rejected_df).select(
        "kafka_offset", "element_index", *SILVER.names
    )
    assert_rows_equal(
        recovered_df, [(0, 0, *GOOD), (0, 2, "A,b", *GOOD[1:]), (1, 0, *GOOD)]
    )
