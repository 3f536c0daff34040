"""Physical plans: no Python in the hot path, no nested loops over orders."""

import pytest

from dropgrid import jobs

ORDER_SIZED = [
    "vehicle_trips",
    "warehouse_kpis",
    "vehicle_kpis",
    "apply_disruptions",
    "disruption_exposure",
    "demand_forecast",
    "quality_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ORDER_SIZED)
def test_no_python_udf_or_nested_loop(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_forecast_lookback_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.recent_rate(spark, sf001))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_history_pairs_instants_through_equi_joins(spark, sf001):
    plan = _plan(jobs.kpi_history(spark, sf001))
    # The instants x warehouses grid is stored before use; what remains joins on keys.
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
