"""Random small tables with many ties and bad keys, against the SQL oracles."""

import datetime as dt
import random
import tempfile

import pytest

from dropgrid import jobs
from dropgrid.sql import reference_sql
from tests import golden as G
from tests.compare import assert_same_rows


def _orders(seed: int):
    # Made-up orders: few distinct instants (many ties), unknown warehouses and
    # cells, NULL cells and items, and exact copies.
    rng = random.Random(seed)
    instants = [G.at(rng.randint(5, 10), rng.choice([0, 15, 30, 45])) + dt.timedelta(seconds=rng.choice([0, 0, 30])) for _ in range(12)]
    rows = []
    for oid in rng.sample(range(1, 10_000), 250):
        created = rng.choice(instants)
        wh = rng.choice([1, 1, 1, 2, 3, 99])
        cell = rng.choice([None, 0, 500] + list(range(1, 101)))
        items = rng.choice([None, 0, 1, 2, 3, 40])
        rows.append((oid, created, wh, cell, items, created + dt.timedelta(minutes=30), None, "assigned"))
    rows += rng.sample(rows, 20)
    return rows


def _disruptions(seed: int):
    rng = random.Random(seed + 1000)
    types = ["depot_down", "weather_slowdown", "route_closed", "congestion"]
    out = []
    for eid in range(1, 9):
        start = G.at(rng.randint(6, 9), rng.choice([0, 30]))
        end = start + dt.timedelta(minutes=rng.choice([-10, 0, 45, 120, 240]))
        cells = rng.choice([None, [], [1, 2, None, 2], list(range(1, 40))])
        out.append((eid, rng.choice(types), rng.choice(["low", "medium", "high", "High", None]), start, end, rng.choice([None, 1, 2, 3]), cells))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_tables_match_sql(spark, seed):
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-random-"), disruptions=_disruptions(seed), orders=_orders(seed))
    for name in ["demand_forecast"]:
        assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
