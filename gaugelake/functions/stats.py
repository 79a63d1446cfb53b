"""Statistical expressions that are exact for constant signals and handle NaN and infinity explicitly."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_finite(value: Column | str) -> Column:
    """Check that `value` is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return `value > threshold`, or false if either is null or NaN."""
    return F.coalesce((value > threshold) & ~F.isnan(value), F.lit(False))


def clamp(value: Column, limit: float) -> Column:
    """Clamp `value` to [-limit, limit], replacing null and NaN with 0."""
    return F.greatest(
        F.lit(-limit), F.least(F.lit(limit), F.nanvl(F.zeroifnull(value), F.lit(0.0)))
    )


def varies(value: Column | str) -> Column:
    """Aggregate function: check whether a group has more than one distinct value."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation; null for one value, NaN if any is non-finite.

    Merging partial aggregates leaves a floating-point error of about 1e-14 on constant values,
    which would give a stuck sensor huge z-scores. Constant groups therefore return exactly zero.
    """
    is_constant = (F.count(value) > 1) & (F.max(value) - F.min(value) == 0)
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def z_score(value: Column | str, mean: Column | str, scale: Column | str) -> Column:
    """Return `(value - mean) / scale`, or null if `scale` is null or zero."""
    return F.try_divide(F.try_subtract(value, mean), scale)


def median_of_sorted(values: Column) -> Column:
    """Return the median of an ascending array: its middle value, or the mean of the middle two."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
