"""Spark generator expressions for reshaping rows."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_cases(
    case_col: str, cases: Iterable, columns_fn: Callable[..., Mapping[str, Column]]
) -> Column:
    """Generate one row per case, with the case in `case_col` followed by `columns_fn(case)`.

    Aggregating in wide format and unpivoting afterwards reduces the amount of shuffled data.
    """

    def build_struct(case) -> Column:
        aliased_columns = (
            column.alias(alias) for alias, column in columns_fn(case).items()
        )
        return F.struct(F.lit(case).alias(case_col), *aliased_columns)

    return F.inline(F.array(*map(build_struct, cases)))


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap expensive `columns` in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the expressions it uses, once per
    reference. It cannot push a filter on a generator's output below the generator.
    """
    return F.inline(F.array(F.struct(*columns)))
