"""Alert rules and severity levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.stats import exceeds

DEFAULT_THRESHOLD = 3.0
CANDIDATE_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)

CRITICAL = "critical"
WARNING = "warning"
NORMAL = "normal"

# Dashboard color for each severity.
SEVERITY_COLORS = {CRITICAL: "red", WARNING: "orange", NORMAL: "lightgray"}


def mean_ratio_flag(mean_col: str, stddev_col: str, threshold: float) -> Column:
    """Flag gold windows where |mean| > threshold * stddev. Never returns null.

    The rule compares a window against its own statistics, so it fires on steady signals rather
    than spikes. Spikes are detected by the per-reading rule in `gaugelake.operators.scores`.
    """
    return exceeds(F.abs(mean_col), threshold * F.col(stddev_col))


def severity(temperature_flag: Column, vibration_flag: Column) -> Column:
    """Return normal, warning or critical when zero, one or both flags are set. Null counts as false."""
    flag_count = sum(
        flag.eqNullSafe(True).cast("int") for flag in (temperature_flag, vibration_flag)
    )
    return F.get(F.lit([NORMAL, WARNING, CRITICAL]), flag_count)


def is_alert(severity_col: str = "alert_severity") -> Column:
    """Check whether the severity is exactly warning or critical."""
    return F.col(severity_col).isin(WARNING, CRITICAL)


def severity_rank(severity_col: str = "alert_severity") -> Column:
    """Return 1 for critical, 2 for warning and 3 for any other value."""
    return (
        F.when(F.col(severity_col) == CRITICAL, 1)
        .when(F.col(severity_col) == WARNING, 2)
        .otherwise(3)
    )


def worst_severity(severity_col: str = "alert_severity") -> Column:
    """Aggregate function: return the highest severity in a group. Unknown values count as normal."""
    return F.element_at(
        F.lit([CRITICAL, WARNING, NORMAL]), F.min(severity_rank(severity_col))
    )


def severity_color(severity_col: str = "alert_severity") -> Column:
    """Return the dashboard color for a severity, or null for unknown values."""
    colors = F.map_from_arrays(
        F.lit(list(SEVERITY_COLORS)), F.lit(list(SEVERITY_COLORS.values()))
    )
    return F.try_element_at(colors, F.col(severity_col))
