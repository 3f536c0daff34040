"""The golden delivery day: exact expected trips, KPIs and forecast."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from dropgrid import jobs
from tests import golden as G


@pytest.fixture(scope="module")
def day(spark):
    return G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-golden-"))


def test_trips(spark, day):
    rows = {r.order_id: r for r in jobs.vehicle_trips(spark, day, G.AS_OF).collect()}
    sla = {r.order_id: r.sla_met for r in jobs.order_sla(spark, day, G.AS_OF).collect()}
    assert set(rows) == set(G.EXPECTED_TRIPS)
    for oid, exp in G.EXPECTED_TRIPS.items():
        r = rows[oid]
        got = (r.seq_in_wh, r.vehicle_id, r.dist_km, r.prep_min, r.total_prep_min, r.travel_min,
               r.trip_start_at, r.expected_delivery_at, r.status_asof, sla[oid])
        assert got == exp, oid


def test_warehouse_kpis(spark, day):
    rows = {r.warehouse_id: tuple(r)[1:] for r in jobs.warehouse_kpis(spark, day, G.AS_OF).collect()}
    assert rows == G.EXPECTED_KPIS


def test_vehicle_kpis(spark, day):
    rows = {r.vehicle_id: r for r in jobs.vehicle_kpis(spark, day, G.AS_OF).collect()}
    assert {v: float(r.share_en_route) for v, r in rows.items()} == {
        1: 0.0, 2: 0.0, 3: 0.0, 10: 0.0, 9: 0.0, 17: 1.0, 18: 1.0, 4: 1.0
    }
    for oid, exp in G.EXPECTED_TRIPS.items():
        r = rows[exp[1]]
        assert (float(r.avg_route_min), float(r.avg_prep_min)) == (exp[5], exp[4])


def test_forecast(spark, day):
    fc = jobs.demand_forecast(spark, day, G.AS_OF)
    assert fc.count() == 180
    last = {r.warehouse_id: r.cum_forecast for r in fc.filter(F.col("ts") == G.at(10, 0)).collect()}
    assert last == pytest.approx({1: 63.3, 2: 42.0, 3: 42.0})
    w1 = {r.ts: r.forecast_orders_per_min for r in fc.filter("warehouse_id = 1").collect()}
    assert w1[G.at(9, 30)] == pytest.approx(1.35)
    assert all(v == pytest.approx(1.05) for t, v in w1.items() if t != G.at(9, 30))
    rr = {r.warehouse_id: r.recent_rate_per_min for r in jobs.recent_rate(spark, day, G.AS_OF).collect()}
    assert rr == {1: 1.5, 2: 1.0, 3: 1.0}


def test_kpi_history_equals_single_instants(spark, day):
    hist = jobs.kpi_history(spark, day)
    for tick_id, as_of in [(1, "2025-01-01 09:00:00"), (2, "2025-01-01 09:30:00"), (3, "2025-01-01 23:30:00"), (4, "2025-01-01 07:00:00")]:
        got = {r.warehouse_id: tuple(r)[3:] for r in hist.filter(F.col("tick_id") == tick_id).collect()}
        exp = {r.warehouse_id: tuple(r)[1:] for r in jobs.warehouse_kpis(spark, day, as_of).collect()}
        assert got == exp, as_of
    assert {r.warehouse_id: tuple(r)[3:] for r in hist.filter("tick_id = 1").collect()} == G.EXPECTED_KPIS


def test_no_disruptions_is_neutral(spark):
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-golden-"), disruptions=[])
    rows = jobs.apply_disruptions(spark, folder, G.AS_OF).collect()
    assert {(r.depot_prep_penalty_min, float(r.weather_mult), r.route_penalty_min) for r in rows} == {(0, 1.0, 0)}
    status = {r.order_id: r.status_asof for r in jobs.delivery_status(spark, folder, G.AS_OF).collect()}
    assert status[8] == "in_progress" and status[1] == "delivered"


def test_weather_exact_decimal_ceiling(spark):
    # 25 km in light weather: ceil(50 * 1.10) = 55 minutes; doubles would give 56.
    far = (G.cell(25, 0), 25, 0, "open")
    disruptions = [(1, "weather_slowdown", "low", G.at(8, 0), G.at(10, 0), None, None)]
    orders = [(1, G.at(8, 0), 2, far[0], 1, G.at(8, 30), None, "assigned")]
    folder = G.write_tables(
        spark, tempfile.mkdtemp(prefix="dropgrid-golden-"), disruptions=disruptions, orders=orders, extra_cells=[far]
    )
    trip = jobs.vehicle_trips(spark, folder, G.AS_OF).first()
    assert (trip.dist_km, trip.base_travel_min, trip.travel_min) == (25, 50, 55)


def test_ninth_order_returns_to_first_vehicle(spark):
    orders = [
        (i, G.at(23, 50) + dt.timedelta(minutes=i), 1, G.cell(0, 1), 1, G.at(23, 59), None, "assigned") for i in range(1, 10)
    ]
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-golden-"), disruptions=[], orders=orders)
    vehicles = {r.order_id: r.vehicle_id for r in jobs.assign_vehicles(spark, folder).collect()}
    assert vehicles[9] == vehicles[1] == 1 and vehicles[8] == 8


def test_forecast_wraps_at_midnight_and_keeps_seconds(spark, day):
    late = jobs.minute_spine(spark, day, "2025-01-01 23:30:00").filter("warehouse_id = 1").orderBy("ts").collect()
    assert [r.minute_of_day for r in late[28:31]] == [1439, 0, 1]
    odd = jobs.minute_spine(spark, day, "2025-01-01 09:00:30").filter("warehouse_id = 1").orderBy("ts").first()
    assert odd.ts == G.at(9, 1) + dt.timedelta(seconds=30)
