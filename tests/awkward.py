"""A small edge-case dataset. All rows, IDs and malformed payloads are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from gaugelake.sources.datasets import SCHEMAS
from tests.support import (
    INF,
    NAN,
    make_arrow_table,
    at,
    encoded,
    make_message,
    make_payload,
    reading,
    window,
)

DAY = 24 * 60
EDGE_CASE_DEVICE_IDS = ["", "A", "a ", "gerät", "\U0001f4a7", "\uff41", "x" * 300]


def write(output_dir: Path, empty: bool = False) -> Path:
    """Write all tables to `output_dir` as Parquet, with no rows if `empty` is set."""
    rng = random.Random(7)
    bronze_messages = _make_messages(
        rng, first_minute=3 * DAY - 1, first_offset=2**33 - 40
    )
    topic_messages = [
        *bronze_messages[-25:],
        *_make_messages(rng, first_minute=3 * DAY + 19, first_offset=2**34),
    ]
    invalid_messages = [
        make_message(b"lost \xff?", 1, at(3 * DAY + 20), b"\xfe", 9),
        make_message(None, 2, at(3 * DAY), None, 8),
    ]
    tables = {
        "sensor_readings": _make_readings(rng),
        "bronze_messages": bronze_messages + rng.sample(bronze_messages, 60),
        "topic_messages": [*map(encoded, topic_messages), *invalid_messages],
        "alert_history": _make_alerts(rng),
        "devices": _make_devices(),
        "incidents": [
            (incident_id, *row, None)
            for incident_id, row in enumerate(_make_incidents())
        ],
        "threshold_changes": [
            (change_id, *row) for change_id, row in enumerate(_make_threshold_changes())
        ],
        "stored_windows": _make_stored_windows(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table([] if empty else rows, SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _make_random_reading(
    rng: random.Random, device: str, event_time: datetime, vibration_mean: float = 1.0
) -> tuple:
    is_spike = rng.random() < 0.03
    factor = 3.0 if is_spike else 1.0
    signals = (
        rng.gauss(50, 2) * factor,
        rng.gauss(vibration_mean, 0.1) * factor,
        rng.gauss(100, 3),
    )
    label = rng.choice([is_spike] * 9 + [None])
    return reading(event_time, *(round(value, 2) for value in signals), device, label)


def _make_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for device, step in (("a", 2), ("b", 4), ("c", 5), ("d", 30)):
        for start in (0, DAY - 8, 3 * DAY - 16):
            for second in range(0, 16 * 60, step):
                rows.append(
                    _make_random_reading(
                        rng, device, at(start, second), 1.0 if second < 500 else 1.6
                    )
                )
    # Dropouts of one to seven minutes, and gaps of exactly and just over two minutes.
    rows += [
        _make_random_reading(rng, "gaps", at(minute, 1))
        for minute in (0, 2, 8, 15, 23, DAY - 2, DAY + 2)
    ]
    rows += [
        _make_random_reading(rng, "gaps", event_time)
        for event_time in (at(40), at(42), at(44, micros=1))
    ]
    # Stuck values across midnight and around a skipped reading, then runs of exactly ten and nine readings.
    rows += [
        reading(at(DAY - 2, 3 * step), 0.1, 0.0, 90 + step, "frozen")
        for step in range(70)
    ]
    rows += [
        reading(at(DAY - 1, 1), NAN, device="frozen"),
        reading(at(DAY + 1, 30), 0.3, -0.0, 7, "frozen"),
    ]
    rows += [
        reading(at(DAY + 9, step), step // 10, step // 9, step, "frozen")
        for step in range(3, 70)
    ]
    rows += [
        reading(at(3, 1), INF),
        reading(at(4, 1), vib=-INF),
        reading(at(4, 3), vib=INF),
    ]
    rows += [reading(at(5, 1), pressure=NAN), reading(at(99), NAN, device="only-nan")]
    rows += [
        _make_random_reading(rng, device, at(7, micros=index))
        for index, device in enumerate(EDGE_CASE_DEVICE_IDS)
    ]
    rows += [
        _make_random_reading(rng, "b", at(3 * DAY, micros=-1)),
        _make_random_reading(rng, "new", at(3 * DAY - 1)),
    ]
    return rows + rng.sample(rows, 150) + [rows[40]] * 30


def _make_edge_case_payloads(row: tuple) -> list[str | None]:
    valid = make_payload(row)
    mixed_case = valid.replace("device_id", "DEVICE_ID").replace(
        "pressure_psi", "Pressure_PSI"
    )
    with_commas = make_payload(row, temperature_c="50,5", device_id="a,b")
    overrides = [
        {"device_id": value}
        for value in (None, 7, True, 'quote " and \\ slash', *EDGE_CASE_DEVICE_IDS)
    ] + [
        {"event_time": value}
        for value in (
            None,
            "no fix",
            "12:30:00",
            "1709510400",
            int(row[1].timestamp()),
            0,
            -90,
            1.5,
        )
    ]
    overrides += [
        {"event_time": row[1].strftime(fmt)}
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ")
    ]
    overrides += [{"injected_anomaly": value} for value in ("true", 1, None)]
    overrides += [
        {"relay": {"device_id": "r", "hops": [1]}, "firmware": "2.4"},
        {"firmware": [3]},
    ]
    for signal in ("temperature_c", "vibration_mm_s", "pressure_psi"):
        values = (
            None,
            NAN,
            -INF,
            "NaN",
            "-inf",
            " 4.5 ",
            "4.5d",
            "1e2",
            "0x2B",
            "",
            True,
            [1],
            {"raw": 1},
        )
        overrides += [{signal: value} for value in values]
    return [
        *(None, "", " \t\n", "{}", "[]", "17", "null", '"ping"', "link lost"),
        *(valid[:-9], valid + " x", valid + valid),
        *(
            mixed_case,
            with_commas,
            f"[{valid}]",
            f"[5, {mixed_case}, null, {with_commas}, {make_payload(row, pressure_psi=NAN)}]",
        ),
        valid[:-1] + ', "temperature_c": "hot"}',
        valid[:-1] + ', "pressure_psi": 1, "pressure_psi": "2"}',
        *(make_payload(row, **override) for override in overrides),
    ]


def _make_messages(
    rng: random.Random, first_minute: int, first_offset: int
) -> list[tuple]:
    messages = []
    for second in range(0, 20 * 60, 2):
        arrival = at(first_minute, second)
        for device, clock_skew in (("a", 0), ("b", 9), ("c", -400)):
            if device != "a" and (second % 8 or 300 < second < 420 or second > 1100):
                continue
            row = _make_random_reading(
                rng,
                device,
                arrival + timedelta(seconds=clock_skew, microseconds=second % 7),
            )
            messages.append(
                (
                    arrival,
                    rng.choice([device] * 20 + [None, "relay"]),
                    make_payload(row),
                )
            )
            if rng.random() < 0.08:
                resent_payload = make_payload(
                    row, **rng.choice([{}, {"temperature_c": 1.0}])
                )
                messages.append(
                    (
                        arrival + timedelta(seconds=rng.choice([-1, 0, 3, 200])),
                        device,
                        resent_payload,
                    )
                )
    for index in range(len(_make_edge_case_payloads(reading(at())))):
        arrival = at(first_minute, 11 * index, 500_000)
        messages.append(
            (
                arrival,
                rng.choice(["a", "odd", None]),
                _make_edge_case_payloads(reading(arrival))[index],
            )
        )
    messages.append(
        (
            at(first_minute + 15),
            "a",
            make_payload(reading(datetime(2000, 1, 1, tzinfo=UTC))),
        )
    )

    offsets = [first_offset] * 3
    rows = []
    for arrival, key, payload in sorted(
        messages, key=lambda item: item[0] + timedelta(seconds=rng.random() * 5)
    ):
        partition = rng.choice([0, 0, 0, 1]) if key == "a" else 2
        offsets[partition] += rng.choice([1] * 40 + [2, 9])
        rows.append(make_message(payload, offsets[partition], arrival, key, partition))
    return rows


def _make_alerts(rng: random.Random) -> list[tuple]:
    severities = ["normal"] * 6 + [
        "warning",
        "warning",
        "critical",
        "Critical",
        "warning ",
    ]
    stat_values = [0.0, 1.0, 3.0, -9.0, 50.0, NAN, INF]
    rows = []
    for device in ["a", "b", "c", "d", "e", "f", "unregistered", *EDGE_CASE_DEVICE_IDS]:
        for minute in [
            *range(DAY - 20, DAY + 20),
            *rng.sample(range(DAY - 20, DAY + 20), 5),
        ]:
            if rng.random() < 0.9:
                stats = [
                    rng.choice(stat_values + extra)
                    for extra in ([], [None], [], [None])
                ]
                rows.append(window(minute, rng.choice(severities), device, stats))
    # Windows that match the stuck sensor's readings, plus one conflicting duplicate.
    rows += [
        window(minute, "warning", "frozen", (0.1, 0.0, 0.0, 0.0))
        for minute in (DAY - 2, DAY)
    ]
    rows += [window(DAY, "warning", "frozen", (0.1, None, 0.0, 0.0))]
    return rows + rng.sample(rows, 40) + [window(DAY + 0.5, "warning")]


def _make_stored_windows() -> list[tuple]:
    oversized_window = (at(2), at(5), *window(2, "normal")[2:])
    return [
        oversized_window,
        *(
            window(minute, "normal", device)
            for minute in (0, 1, 1, 90)
            for device in "ab"
        ),
    ]


def _make_devices() -> list[tuple]:
    return [
        ("a", "North Mill", 1, "pump", 54.0, 3.0),
        ("b", "north mill ", 1, "PUMP ", None, 1.2),
        ("c", "NORTH MILL", 1, None, NAN, NAN),
        ("d", "north mill", 1, "fan", 49.0, INF),
        ("e", " ", None, "", None, None),
        ("f", None, 2, "all", None, None),
        ("frozen", None, 1, "fan", 0.1, 0.0),
        ("never-sends", "all", 2, "fan", 1.0, 1.0),
        *(
            (device, "Süd", None, "gearbox", 0.0, None)
            for device in EDGE_CASE_DEVICE_IDS
        ),
    ]


def _make_incidents() -> list[tuple]:
    return [
        ("a", at(10), at(12), "overheat"),
        ("a", at(10), at(12), "OVERHEAT "),
        ("a", at(11, 7), at(11, 30), None),
        ("a", at(11, 8), at(11, 8), " "),
        ("a", at(DAY - 1, 31), at(DAY + 3, 59), "bearing wear"),
        ("a", at(3 * DAY - 9, 13), at(3 * DAY - 5), "bearing wear"),
        ("b", at(-DAY), None, "pressure leak"),
        ("b", at(9 * DAY), None, "pressure leak"),
        ("c", at(9), at(8), "overheat"),
        ("c", None, at(8), "overheat"),
        (None, at(1), at(8), "overheat"),
        ("mistyped", at(1), at(8), "overheat"),
    ]


def _make_threshold_changes() -> list[tuple]:
    return [
        ("a", at(5), 4.0),
        ("a", at(5), 0.5),
        ("a", at(6, 30), None),
        ("a", at(-5), 2.0),
        ("a", at(DAY), INF),
        ("b", at(2), NAN),
        ("b", at(DAY), -1.0),
        ("c", at(9 * DAY), 1.0),
        ("c", None, 1.0),
        (None, at(), 0.1),
    ]
