"""Properties of the delivery model that must hold for any input."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropgrid import jobs
from tests import golden as G

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

TYPES = ["depot_down", "weather_slowdown", "route_closed", "congestion", "Depot_Down"]
SEVERITIES = ["low", "medium", "high", "critical", None]


@st.composite
def disruption(draw, event_id):
    start = G.at(draw(st.integers(6, 10)), draw(st.integers(0, 59)))
    end = start + dt.timedelta(minutes=draw(st.integers(-30, 240)))
    cells = draw(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(1, 100)), max_size=6)))
    return (
        event_id,
        draw(st.sampled_from(TYPES)),
        draw(st.sampled_from(SEVERITIES)),
        start,
        end,
        draw(st.one_of(st.none(), st.integers(1, 3))),
        cells,
    )


def _trips(spark, disruptions):
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-prop-"), disruptions=disruptions)
    return {r.order_id: r for r in jobs.vehicle_trips(spark, folder, G.AS_OF).collect()}


@SETTINGS
@given(st.data())
def test_a_new_disruption_never_makes_an_arrival_earlier(spark, data):
    base = [data.draw(disruption(i)) for i in range(1, 4)]
    extra = data.draw(disruption(99))
    before = _trips(spark, base)
    after = _trips(spark, base + [extra])
    assert set(before) == set(after)
    assert all(after[o].expected_delivery_at >= before[o].expected_delivery_at for o in before)


@SETTINGS
@given(st.data())
def test_repeated_and_inactive_disruptions_change_nothing(spark, data):
    base = [data.draw(disruption(i)) for i in range(1, 4)]
    inactive = (50, "depot_down", "high", G.at(11, 0), G.at(12, 0), 1, None)
    a = _trips(spark, base)
    b = _trips(spark, base + base[:1] + [inactive])
    assert {o: tuple(r) for o, r in a.items()} == {o: tuple(r) for o, r in b.items()}


def test_one_trip_per_order_and_balanced_slots(spark, sf001):
    trips = jobs.vehicle_trips(spark, sf001)
    assert trips.count() == trips.select("order_id").distinct().count()
    bal = jobs.vehicle_slot_balance(spark, sf001)
    assert bal.filter(F.col("max_slot_orders") - F.col("min_slot_orders") > 1).count() == 0


def test_partitioning_does_not_matter(spark, sf001):
    from dropgrid.operators import trips as TR
    from dropgrid.sources.tables import load_tables

    t = load_tables(spark, sf001)
    shuffled = t.delivery_orders.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    a = TR.vehicle_trips(t.warehouses, t.grid_cells, t.vehicles, shuffled, t.disruptions, t.legacy_disruptions)
    b = jobs.vehicle_trips(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_forecast_shape_and_running_total(spark, sf001):
    for as_of in ["2025-01-01 09:00:00", "2024-12-31 23:30:00", "2025-01-01 09:00:30"]:
        fc = jobs.demand_forecast(spark, sf001, as_of)
        per_wh = fc.groupBy("warehouse_id").count()
        assert per_wh.filter("count != 60").count() == 0
        assert per_wh.count() == 120
        rows = fc.orderBy("warehouse_id", "ts").collect()
        for prev, cur in zip(rows, rows[1:]):
            if prev.warehouse_id == cur.warehouse_id:
                assert cur.cum_forecast >= prev.cum_forecast
