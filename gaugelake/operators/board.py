"""Alert dashboard queries, computed in Spark without collecting the gold table to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.rules import CRITICAL, WARNING, severity_color, severity_rank


def filter_latest_window(gold: DataFrame) -> DataFrame:
    """Return the rows with the latest `window_end`, including duplicate and conflicting rows."""
    return gold.filter(F.col("window_end") == gold.agg(F.max("window_end")).scalar())


def compute_headline_metrics(gold: DataFrame) -> DataFrame:
    """Return a single row with the latest window's end time, device count and alert counts."""
    return filter_latest_window(gold).agg(
        F.max("window_end").alias("latest_window_end"),
        F.count_distinct("device_id").alias("devices_reporting"),
        F.count_if(F.col("alert_severity") == CRITICAL).alias("critical_alerts"),
        F.count_if(F.col("alert_severity") == WARNING).alias("warning_alerts"),
        (F.count("*") > 0).alias("has_data"),
    )


def get_device_status(gold: DataFrame) -> DataFrame:
    """Return device means and severity for the latest window, with two sort keys.

    `board_rank` sorts severities in descending alphabetical order, which puts critical last.
    `urgency_rank` puts it first.
    """
    status = filter_latest_window(gold).select(
        "device_id", "temp_mean", "vib_mean", "alert_severity"
    )
    severities_desc = status.agg(
        F.sort_array(F.collect_set("alert_severity"), asc=False)
    ).scalar()
    board_rank = F.array_position(severities_desc, F.col("alert_severity")).cast("int")
    return status.withColumns(
        {"board_rank": board_rank, "urgency_rank": severity_rank()}
    )


def build_alert_timeline(gold: DataFrame) -> DataFrame:
    """Return one timeline point per gold row, coloured by severity."""
    return gold.select(
        "window_end", "device_id", "alert_severity", severity_color().alias("color")
    )
