"""Notifications for alert windows, with a per-device cooldown and severity escalation."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake.functions.clock import MICROS_PER_MINUTE
from gaugelake.functions.rules import CRITICAL, WARNING, is_alert
from gaugelake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import MicroBatch
from gaugelake.sources.workspace import cached
from gaugelake.streaming.runner import Stream, start_foreach_batch

NAME = "notifications"
OUTBOX = schema(
    device_id=STRING, window_start=TIMESTAMP, alert_severity=STRING, reason=STRING
)
LATEST_NOTIFICATIONS = schema(device_id=STRING, minute=LONG, is_critical=BOOLEAN)
_SENT_NOTIFICATIONS = schema(LATEST_NOTIFICATIONS, reason=STRING)


def start_notifications(gold: DataFrame, lake: Lake, quiet_minutes: int = 10) -> Stream:
    """Append alerts to the outbox with a per-device cooldown of `quiet_minutes`, which escalations bypass.

    State holds each device's latest notification. That is enough to suppress replayed alerts, so no
    watermark is needed. Duplicates are pre-aggregated before the shuffle, so each device contributes
    one row per minute to its task.
    """
    outbox = lake.table(NAME, OUTBOX, "window_start")
    state = lake.memory(NAME, "latest", LATEST_NOTIFICATIONS)

    def throttle_alerts(device_alerts: pa.Table) -> pa.Table:
        last_notification, notifications = None, []
        for row in device_alerts.sort_by(
            [("is_fresh", "ascending"), ("minute", "ascending")]
        ).to_pylist():
            alert = (row["minute"], row["is_critical"])
            if reason := _get_notification_reason(
                alert, last_notification, quiet_minutes * MICROS_PER_MINUTE
            ):
                last_notification = alert
                notifications += [row | {"reason": reason}] if row["is_fresh"] else []
        return pa.Table.from_pylist(notifications, to_arrow_schema(_SENT_NOTIFICATIONS))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        state_df = state.before(batch)
        minutes_df = batch_df.groupBy("device_id", "minute").agg(
            F.max("is_critical").alias("is_critical")
        )
        new_alerts_df = minutes_df.withColumn("is_fresh", F.lit(True))
        combined_df = new_alerts_df.unionByName(
            state_df.withColumn("is_fresh", F.lit(False))
        )
        with cached(
            combined_df.groupBy("device_id").applyInArrow(
                throttle_alerts, _SENT_NOTIFICATIONS
            )
        ) as notifications_df:
            severity = F.when(F.col("is_critical"), CRITICAL).otherwise(WARNING)
            outbox_columns = {
                "window_start": F.timestamp_micros("minute"),
                "alert_severity": severity,
            }
            outbox.append(notifications_df.withColumns(outbox_columns), batch)
            latest_agg = F.max(F.struct("minute", "is_critical")).alias("last")
            latest_df = (
                state_df.unionByName(notifications_df.drop("reason"))
                .groupBy("device_id")
                .agg(latest_agg)
            )
            state.keep(latest_df.select("device_id", "last.*"), batch)

    alerts_df = gold.where(is_alert()).select(
        "device_id",
        F.unix_micros("window_start").alias("minute"),
        (F.col("alert_severity") == CRITICAL).alias("is_critical"),
    )
    return Stream(
        NAME, start_foreach_batch(alerts_df, lake, NAME, process_batch), outbox
    )


def _get_notification_reason(
    alert: tuple[int, bool],
    last_notification: tuple[int, bool] | None,
    cooldown_micros: int,
) -> str | None:
    """Return the reason to notify for an alert given the last notification, or None if it is suppressed."""
    if last_notification is None:
        return "new"
    (minute, is_critical), (notified_at, was_critical) = alert, last_notification
    if minute - notified_at >= cooldown_micros:
        return "new"
    return (
        "escalation"
        if minute > notified_at and is_critical and not was_critical
        else None
    )
