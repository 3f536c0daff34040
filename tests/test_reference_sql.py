"""Each job against its independently written DuckDB SQL at sf0.01."""

import pytest

from dropgrid import jobs
from dropgrid.sql import reference_sql
from tests.compare import assert_same_rows

CHECKED = [
    "stage_warehouses",
    "stage_vehicles",
    "stage_grid",
    "stage_orders",
    "stage_disruptions",
    "fleet_roster",
    "demand_bands",
    "orders_by_demand_band",
    "flag_active",
    "disruption_impacts",
    "depot_penalty",
    "weather_factor",
    "route_penalty",
    "apply_disruptions",
    "sequence_orders",
    "assign_vehicles",
    "prep_minutes",
    "fleet_capacity",
    "minute_spine",
    "orders_per_minute",
    "recent_rate",
    "minute_profile",
    "blend_forecast",
    "demand_forecast",
    "forecast_dense_rate",
    "forecast_mean_profile",
    "check_unique",
    "check_not_null",
    "check_relationship",
    "check_constraints",
    "check_not_empty",
    "active_disruptions_history",
    "vehicle_slot_balance",
    "actual_on_time",
    "status_mismatch",
    "cell_demand",
    "stream_orders_per_minute",
    "stream_order_validation",
    "scan_table",
    "replace_table",
    "publish_views",
    "smoke_checks",
    "eta_backtest",
    "plan_shifts",
    "draw_zones",
    "reroute_orders",
]

HISTORY = [
    "forecast_history",
    "forecast_backtest",
    "fit_forecast_alpha",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, odd, reference_sql(name))


@pytest.mark.parametrize("name", HISTORY)
def test_history_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, reference_sql(name))
