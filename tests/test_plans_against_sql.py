"""Check that each plan with a reference SQL query returns the same columns, types and rows as that query."""

import importlib
import importlib.util

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from gaugelake.plans.catalog import PLANS
from tests.support import assert_rows_equal, collect_rows, run_sql


def get_reference_sql(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
@pytest.mark.parametrize("kind", ["fleet", "awkward", "empty"])
def test_plan_matches_reference_sql(spark, data_dirs, kind, name):
    expected = run_sql(get_reference_sql(name), data_dirs[kind])
    result_df = PLANS[name](spark, data_dirs[kind])

    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result_df, collect_rows(expected))
    assert len(expected) or kind == "empty"
    assert not spark.streams.active
