"""Summary statistics for temperature and vibration that can be merged without the raw readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.schemas import ALERT_SIGNALS, DOUBLE, LONG, schema

# "scatter" is the sum of squared deviations from the mean (M2).
_STAT_NAMES = ("mean", "scatter", "min", "max")
MOMENTS_SCHEMA = schema(
    count=LONG,
    **{f"{signal}_{stat}": DOUBLE for signal in ALERT_SIGNALS for stat in _STAT_NAMES},
)


def aggregate_readings() -> list[Column]:
    """Return aggregate expressions for the `MOMENTS_SCHEMA` columns over a group of finite readings."""
    count = F.count("*")
    columns = [count.alias("count")]
    for signal in ALERT_SIGNALS:
        columns += _alias_stats(
            signal,
            F.avg(signal),
            F.var_pop(signal) * count,
            F.min(signal),
            F.max(signal),
        )
    return columns


def summarize_arrays() -> list[Column]:
    """Compute the `MOMENTS_SCHEMA` columns from a non-empty array of finite values per signal."""
    count = F.size(ALERT_SIGNALS[0]).cast("long")
    columns = [count.alias("count")]
    for signal in ALERT_SIGNALS:
        mean = F.aggregate(signal, F.lit(0.0), lambda acc, x: acc + x) / count
        columns += _alias_stats(
            signal,
            mean,
            _scatter(signal, mean),
            F.array_min(signal),
            F.array_max(signal),
        )
    return columns


def merge_summaries() -> list[Column]:
    """Return aggregate expressions that merge partial summaries into the `MOMENTS_SCHEMA` columns.

    The between-group sum of squares is computed from covariances. Subtracting raw sums of squares
    would cause catastrophic cancellation for signals with a large mean and low variance.
    """
    weight, count = F.col("count"), F.sum("count")
    columns = [count.alias("count")]
    for signal in ALERT_SIGNALS:
        mean, m2, min_value, max_value = _stat_columns(signal)
        pooled_mean = F.sum(weight * mean) / count
        between_group_m2 = F.count("*") * (
            F.covar_pop(weight * mean, mean) - pooled_mean * F.covar_pop(weight, mean)
        )
        total_m2 = F.sum(m2) + F.greatest(between_group_m2, F.lit(0.0))
        columns += _alias_stats(
            signal, pooled_mean, total_m2, F.min(min_value), F.max(max_value)
        )
    return columns


def sample_stddev(signal: str) -> Column:
    """Return a summary's sample standard deviation: null for one reading, exactly zero if all are equal."""
    _, m2, min_value, max_value = _stat_columns(signal)
    return F.sqrt(
        F.try_divide(
            F.when(min_value < max_value, m2).otherwise(0.0), F.col("count") - 1
        )
    )


def _scatter(array_col: str, mean: Column) -> Column:
    """Sum the squared deviations. The mean is wrapped in an array so Spark doesn't recompute it per element."""

    def sum_squared_deviations(center: Column) -> Column:
        return F.aggregate(
            array_col, F.lit(0.0), lambda acc, x: acc + (x - center) * (x - center)
        )

    return F.transform(F.array(mean), sum_squared_deviations)[0]


def _stat_columns(signal: str) -> list[Column]:
    return [F.col(f"{signal}_{stat}") for stat in _STAT_NAMES]


def _alias_stats(signal: str, *values: Column) -> list[Column]:
    return [value.alias(f"{signal}_{stat}") for stat, value in zip(_STAT_NAMES, values)]
