"""The planning reports against plain Python, on small made-up cities full of ties."""

import datetime as dt
import random
import tempfile

import pytest

from dropgrid import jobs
from dropgrid.operators import shifts
from dropgrid.operators.quotes import effect_pieces
from dropgrid.operators.tours import SameSize, Wave
from dropgrid.sources.tables import load_tables
from tests import golden as G
from tests import plain_planning as P


def _city(spark, seed: int) -> str:
    """Many orders at few instants and cells, some repeated, some of unknown warehouses or cells."""
    draw = random.Random(seed)
    orders = []
    for i in range(300):
        created = G.at(8, draw.choice([0, 14, 15, 20])) + dt.timedelta(seconds=draw.choice([0, 0, 30]))
        cell = draw.choice([*range(1, 101), None, 999])
        orders.append((i, created, draw.choice([1, 1, 1, 2, 3, 9]), cell, draw.choice([None, 0, 1, 2, 5, 12]), created, None, "assigned"))
    walls = [draw.sample(range(1, 101), 40) + [None], None]
    closures = [(i, "route_closed", "low", G.at(8, 0), G.at(9, 0), None, cells) for i, cells in enumerate(walls)]
    folder = tempfile.mkdtemp(prefix="dropgrid-city-")
    return G.write_tables(spark, folder, disruptions=closures, orders=orders + orders[:40], extra_cells=[(500, 7, 7, "open"), (501, -5, 0, " Closed")])


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_equal_plain_python(spark, seed):
    folder = _city(spark, seed)
    city = P.City(spark, folder)
    rows = lambda df: [tuple(r) for r in df.collect()]
    for found, expected in [
        (rows(jobs.simulate_fleet(spark, folder)), P.simulate_fleet(city)),
        (rows(jobs.plan_tours(spark, folder)), P.plan_tours(city, 10)),
        (rows(jobs.road_detours(spark, folder)), P.road_detours(city, G.at(9, 0))),
    ]:
        assert len(found) == len(expected) and set(found) == expected
    assert rows(jobs.place_depots(spark, folder, depots=3)) == P.place_depots(city, 3)


def test_no_depot_where_nothing_is_saved(spark):
    at_home = [(1, G.at(8, 0), 2, G.cell(0, 0), 1, G.at(8, 30), None, "assigned")]
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-city-"), orders=at_home)
    assert jobs.place_depots(spark, folder).collect() == []


def test_large_wave_is_planned_in_seconds():
    draw = random.Random(3)
    orders = [(i, draw.randrange(200), draw.randrange(200), draw.randrange(6)) for i in range(20_000)]
    assert len(list(Wave(orders).tours((100, 100), 10))) == len(orders)


def test_outages_beside_larger_ones_cut_nothing(spark):
    outages = [(1, G.at(8, 0), G.at(9, 0), 10), (1, G.at(8, 15), G.at(9, 30), 10), (1, G.at(8, 20), G.at(8, 40), 5)]
    events = spark.createDataFrame(outages, "site_id long, starts_at timestamp_ntz, ends_at timestamp_ntz, minutes int")
    pieces = effect_pieces(events, ["site_id"], "minutes", (5, 10)).collect()
    assert [(p.since, p.until) for p in pieces] == [(G.at(8, 0), G.at(9, 30) + dt.timedelta(microseconds=1))]


def test_effort_of_an_order_does_not_grow_with_its_wave(monkeypatch):
    compared = []
    nearest = SameSize.nearest
    monkeypatch.setattr(SameSize, "nearest", lambda same, x, y: compared.append(len(same.x)) or nearest(same, x, y))
    draw = random.Random(4)
    orders = [(i, draw.randrange(100), draw.randrange(100), draw.randrange(1, 6)) for i in range(20_000)]
    assert len(list(Wave(orders).tours((50, 50), 10))) == len(orders)
    assert sum(compared) < 100 * len(orders)


def test_more_orders_make_more_tasks(spark, monkeypatch):
    t = load_tables(spark, _city(spark, 5))
    monkeypatch.setattr(shifts, "TASK_ORDERS", 10)
    assert shifts.vehicles_out(t.delivery_orders, t.warehouses, t.grid_cells).rdd.getNumPartitions() == 34
