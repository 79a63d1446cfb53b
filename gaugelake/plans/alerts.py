"""Plans for the alert dashboard and alert history reports."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.jobs import dashboard
from gaugelake.operators import board, history, storms
from gaugelake.sources import datasets
from gaugelake.sources.datasets import Source
from gaugelake.sources.lake import Lake


def _read_gold(spark: SparkSession, source: Source) -> DataFrame:
    return datasets.read(spark, source, "alert_history")


def _read_devices(spark: SparkSession, source: Source) -> DataFrame:
    return datasets.read(spark, source, "devices")


def dashboard_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Return the summary metrics for one dashboard refresh."""
    return dashboard.load_snapshot(
        datasets.table(spark, source, "alert_history")
    ).figures


def dashboard_device_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dashboard status of each device in the latest window."""
    return board.get_device_status(_read_gold(spark, source))


def dashboard_alert_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data points for the dashboard's alert timeline."""
    return board.build_alert_timeline(_read_gold(spark, source))


def alert_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each device's consecutive alert minutes into episodes."""
    return history.find_alert_episodes(_read_gold(spark, source))


def severity_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count severity transitions per device to expose flapping alerts."""
    return history.transitions(_read_gold(spark, source))


def top_alerting_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten devices per day, ranked by critical minutes and then warning minutes."""
    return history.rank_alerting_devices(
        _read_gold(spark, source), _read_devices(spark, source)
    )


def fleet_health_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up daily alert metrics at the equipment type, site and fleet levels."""
    return history.roll_up_fleet_health(
        _read_gold(spark, source), _read_devices(spark, source)
    )


def approx_devices_reporting(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct devices per hour and day from stored hourly sketches."""
    sketches = history.build_hourly_sketches(_read_gold(spark, source))
    return history.estimate_distinct_devices(
        Lake.scratch(spark, "sketches").save("device_sketches", sketches)
    )


def co_alerting_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of devices at the same site that tend to alert together."""
    return storms.find_co_alerting_pairs(
        _read_gold(spark, source), _read_devices(spark, source)
    )


def alert_storm_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group co-alerting devices into connected components, so each root cause gets one ticket."""
    return storms.find_storm_groups(
        _read_gold(spark, source), _read_devices(spark, source)
    )
