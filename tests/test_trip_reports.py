"""The trip reports on a few built rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from dropgrid.operators import reports as R


def test_disruption_exposure_counts_by_warehouse_everywhere_and_by_cell(spark):
    trips = spark.createDataFrame(
        [(101, 1, 2), (101, 1, 3), (101, 2, None), (102, 2, 5), (102, 3, 7)],
        "pickup_warehouse_id long, dropoff_cell_id long, items int",
    )
    impacts = spark.createDataFrame(
        [
            (1, "weather_slowdown", "low", None, None, True),
            (2, "weather_slowdown", "high", 102, None, True),
            (3, "depot_down", "low", 101, None, True),
            (4, "depot_down", "low", 103, None, True),
            (5, "route_closed", "low", None, [2, 2, 3, None], True),
            (6, "route_closed", "low", 101, None, True),
            (7, "depot_down", "low", 101, None, False),
        ],
        "event_id long, event_type string, severity string, affected_warehouse_id long, affected_cells array<long>, is_active boolean",
    )
    found = {r.event_id: (r.matched_trips, r.matched_items) for r in R.disruption_exposure(trips, impacts).collect()}
    assert found == {1: (5, 17), 2: (2, 12), 3: (3, 5), 4: (0, 0), 5: (3, 12), 6: (0, 0)}


def test_vehicle_slot_balance_counts_lost_orders_and_uneven_slots(spark):
    assigned = spark.createDataFrame(
        [(101, 1, 801, 1), (101, 1, 801, 9), (101, 1, 801, None), (101, 2, 802, 1), (101, 2, 802, 9), (102, 1, 809, 1)],
        "pickup_warehouse_id long, vehicle_index int, vehicle_id long, dropoff_cell_id long",
    )
    grid = spark.createDataFrame([(1,), (2,)], "cell_id long")
    vehicles = spark.createDataFrame([(801,), (809,)], "vehicle_id long")
    found = sorted(tuple(r) for r in R.vehicle_slot_balance(assigned, grid, vehicles).collect())
    assert found == [(101, 5, 1, 2, 2, 2, 3), (102, 1, 1, 0, 0, 1, 1)]


def test_sla_threshold_sweep_includes_the_threshold_itself(spark):
    trips = spark.createDataFrame([(101, 10, 20), (101, 10, 21), (101, 20, 41)], "pickup_warehouse_id long, total_prep_min int, travel_min int")
    found = sorted(tuple(r) for r in R.sla_threshold_sweep(trips).collect())
    assert found == [(101, 30, 3, 1, Decimal("0.3333")), (101, 45, 3, 2, Decimal("0.6667")), (101, 60, 3, 2, Decimal("0.6667"))]


def test_disruption_delay_separates_caused_misses_from_others(spark):
    # Total prep is prep plus penalty. The first trip is late only through its
    # penalty, the second would be late anyway, the third is faster than usual.
    trips = spark.createDataFrame(
        [(101, 10, 15, 25, 30, 30), (101, 20, 0, 20, 30, 40), (101, 10, 0, 10, 20, 15)],
        "pickup_warehouse_id long, prep_min int, depot_prep_penalty_min int, total_prep_min int, base_travel_min int, travel_min int",
    )
    assert [tuple(r) for r in R.disruption_delay(trips).collect()] == [(101, 3, 2, 25, 1)]


def test_recorded_deliveries_on_time_late_and_before_creation(spark):
    at = lambda minute: dt.datetime(2025, 1, 1, 9, minute)
    orders = spark.createDataFrame(
        [(101, at(10), at(40), at(40), "delivered"), (101, at(10), at(40), at(45), "assigned"), (101, at(10), at(40), at(5), "Delivered "), (101, at(10), at(40), None, "delivered")],
        "pickup_warehouse_id long, created_at timestamp_ntz, promised_at timestamp_ntz, delivered_at timestamp_ntz, status string",
    )
    assert [tuple(r) for r in R.actual_on_time(orders).collect()] == [
        (101, dt.date(2025, 1, 1), 4, 3, 2, Decimal("0.6667"), Decimal("5.00"), 1)
    ]
    assert sorted(tuple(r) for r in R.status_mismatch(orders).collect()) == [("Delivered ", 1, 0, 0), ("assigned", 1, 0, 1), ("delivered", 2, 1, 0)]
