"""Collect the readings around the start of each incident from the reading and ticket streams.

Tickets are rare and arrive late, so a stream-stream join would buffer every reading until the next
ticket arrived. This stream buffers no readings. Its state holds only the tickets that incoming
readings can still match, and it backfills new tickets from the stored readings.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_to_multiple,
    timestamp_literal,
    micros_between,
    seconds_between,
)
from gaugelake.operators.skew import look_up
from gaugelake.schemas import (
    DOUBLE,
    LONG,
    READING_KEY,
    SIGNALS,
    STRING,
    TIMESTAMP,
    schema,
)
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import MicroBatch
from gaugelake.sources.workspace import cached
from gaugelake.streaming.runner import Stream, start_foreach_batch

NAME = "incident_evidence"
EVIDENCE = schema(
    incident_id=LONG,
    device_id=STRING,
    event_time=TIMESTAMP,
    seconds_from_start=DOUBLE,
    **dict.fromkeys(SIGNALS, DOUBLE),
)
TICKETS = schema(incident_id=LONG, device_id=STRING, started_at=TIMESTAMP)


def start_incident_evidence(
    readings: DataFrame,
    lake: Lake,
    incidents: DataFrame,
    read_stored: Callable[[], DataFrame],
    minutes: int = 5,
) -> Stream:
    """Append each reading within `minutes` of an incident's start, once per incident.

    `read_stored` returns a batch read of the table behind `readings`. A ticket is evicted from state
    once readings arrive that are more than the watermark delay past the end of its time range.
    """
    table = lake.table(NAME, EVIDENCE, "event_time")
    state = lake.memory(NAME, "tickets", TICKETS)
    tolerance_micros = minutes * MICROS_PER_MINUTE
    delay_micros = lake.settings.watermark_seconds * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            time_bounds = (
                F.min("started_at"),
                F.max("started_at"),
                F.max("event_time"),
            )
            min_start, max_start, max_event_time = batch_df.agg(
                *map(F.unix_micros, time_bounds)
            ).first()
            new_tickets_df = batch_df.select(*TICKETS.names).dropna()
            tickets_df = state.before(batch).unionByName(new_tickets_df).distinct()
            matches_df = _join_nearby_tickets(
                batch_df.select(*READING_KEY, *SIGNALS), tickets_df, tolerance_micros
            )
            # The first batch already contains all stored readings, so it needs no backfill.
            if batch.number and min_start is not None:
                in_range = F.col("event_time").between(
                    timestamp_literal(min_start - tolerance_micros),
                    timestamp_literal(max_start + tolerance_micros),
                )
                matches_df = matches_df.unionByName(
                    _join_nearby_tickets(
                        read_stored().filter(in_range), new_tickets_df, tolerance_micros
                    )
                )
            with cached(matches_df.distinct()) as deduplicated_df:
                existing_df = table.read(table.days_of(deduplicated_df))
                table.append(
                    deduplicated_df.join(
                        existing_df, ["incident_id", "event_time"], "anti"
                    ),
                    batch,
                )
            is_active = (
                F.lit(True)
                if max_event_time is None
                else F.col("started_at")
                >= timestamp_literal(max_event_time - delay_micros - tolerance_micros)
            )
            state.keep(tickets_df.filter(is_active), batch)

    combined_df = readings.select(*READING_KEY, *SIGNALS).unionByName(
        incidents.select(*TICKETS.names).dropna(), allowMissingColumns=True
    )
    return Stream(
        NAME, start_foreach_batch(combined_df, lake, NAME, process_batch), table
    )


def _join_nearby_tickets(
    readings: DataFrame, tickets: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Range-join readings to tickets, bucketing time by `tolerance_micros` to compare only nearby pairs."""
    bucket_start = floor_to_multiple(F.unix_micros("started_at"), tolerance_micros)
    bucketed_tickets_df = tickets.withColumn(
        "block",
        F.explode(
            F.array(
                bucket_start - tolerance_micros,
                bucket_start,
                bucket_start + tolerance_micros,
            )
        ),
    )
    bucketed_readings_df = readings.withColumn(
        "block", floor_to_multiple(F.unix_micros("event_time"), tolerance_micros)
    )
    return (
        look_up(bucketed_readings_df, bucketed_tickets_df, ["device_id", "block"])
        .filter(F.abs(micros_between("started_at", "event_time")) <= tolerance_micros)
        .withColumn("seconds_from_start", seconds_between("started_at", "event_time"))
        .select(*EVIDENCE.names)
    )
