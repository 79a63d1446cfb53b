"""Check physical plans for scalability regressions."""

import pytest

from gaugelake.operators import board, messages, windows
from gaugelake.plans import alerts, audits, detection, quality, signals
from gaugelake.plans.catalog import PLANS
from tests.support import get_executed_plan

BATCH_PLANS = [
    name
    for name, plan in PLANS.items()
    if plan.__module__
    in {module.__name__ for module in (alerts, audits, detection, quality, signals)}
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", BATCH_PLANS)
def test_plan_avoids_cross_joins_python_udfs_and_repeated_json_parsing(
    spark, data_dirs, name
):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - count), count
        )
        return [executions.apply(index) for index in range(executions.size())]

    previous_execution_id = max(
        (execution.executionId() for execution in get_recent_executions(1)), default=-1
    )
    assert (
        get_executed_plan(PLANS[name](spark, data_dirs["awkward"])).count("from_json(")
        <= 1
    )
    # These executions include intermediate plans that write a checkpoint or a table.
    for execution in get_recent_executions(
        get_recent_executions(1)[0].executionId() - previous_execution_id
    ):
        assert not [
            node
            for node in UNSCALABLE_OPERATORS
            if node in execution.physicalPlanDescription()
        ]


def test_silver_shuffles_once_with_map_side_deduplication(awkward_table):
    plan = get_executed_plan(messages.to_silver(awkward_table("bronze_messages")))
    assert (
        plan.count("Exchange") == 1
        and "partial_min" in plan
        and "device_key" not in plan
    )


def test_gold_prunes_unused_columns_and_shuffles_once(awkward_table):
    plan = get_executed_plan(windows.to_gold(awkward_table("sensor_readings")))
    assert plan.count("Exchange") == 1 and "partial_avg" in plan
    assert "pressure_psi" not in plan and "injected_anomaly" not in plan


def test_alert_timeline_does_not_shuffle(awkward_table):
    assert "Exchange" not in get_executed_plan(
        board.build_alert_timeline(awkward_table("alert_history"))
    )
