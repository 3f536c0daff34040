"""Measured disruption costs against a plain least-squares fit, trip by trip."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest

from dropgrid import jobs
from tests import golden as G

TYPES = ["depot_down", "route_closed", "weather_slowdown"]
SEVERITIES = ["low", "medium", "high"]


def _fit(spark, folder):
    """(trips, measured) per type and severity, from one row of numbers per trip."""
    trips = jobs.vehicle_trips(spark, folder).collect()
    delivered = {o.order_id: o.delivered_at for o in jobs.scan_table(spark, folder).collect()}
    events = jobs.stage_disruptions(spark, folder).collect()
    rows, took = [], []
    for t in trips:
        if delivered[t.order_id] is None:
            continue
        row = [0.0] * 9 + [1, t.base_travel_min]
        for i, kind in enumerate(TYPES):
            hits = [
                SEVERITIES.index(e.severity)
                for e in events
                if e.event_type == kind and e.severity in SEVERITIES and e.starts_at <= t.created_at <= e.ends_at
                and (t.dropoff_cell_id in (e.affected_cells or []) if i == 1 else e.affected_warehouse_id == t.pickup_warehouse_id or (i == 2 and e.affected_warehouse_id is None))
            ]
            if hits:
                row[3 * i + max(hits)] = t.base_travel_min if i == 2 else 1
        rows.append(row)
        took.append((delivered[t.order_id] - t.created_at) / dt.timedelta(minutes=1))
    x = np.array(rows).reshape(-1, 11)
    # The squares of the nine values are nine more errors.
    found = np.linalg.lstsq(np.vstack([x, np.eye(9, 11)]), np.array([*took, *[0.0] * 9]), rcond=None)[0]
    return {(kind, s): found[3 * i + j] for i, kind in enumerate(TYPES) for j, s in enumerate(SEVERITIES)}


def _city(spark, orders: int) -> str:
    """Made-up orders and disruptions of every kind, many of them at the same time."""
    draw = random.Random(orders)
    events = []
    for i in range(40):
        since = G.at(8, draw.randrange(60))
        cells = draw.sample(range(1, 101), 20)
        events.append((i, draw.choice(TYPES), draw.choice([*SEVERITIES, "Low", None]), since, since + dt.timedelta(minutes=draw.choice([0, 5, 10])), draw.choice([None, 1, 2]), cells))
    rows = []
    for i in range(orders):
        created = G.at(8, draw.randrange(60))
        delivered = created + dt.timedelta(seconds=draw.randrange(6000)) if draw.random() < 0.8 else None
        rows.append((i, created, draw.choice([1, 2]), draw.randrange(1, 101), 1, created, delivered, "assigned"))
    return G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-costs-"), disruptions=events, orders=rows + rows[:20])


@pytest.mark.parametrize("orders", [0, 30, 600])
def test_costs_equal_a_plain_fit(spark, orders):
    folder = _city(spark, orders)
    expected, found = _fit(spark, folder), jobs.calibrate_penalties(spark, folder).collect()
    assert {(r.event_type, r.severity) for r in found} == set(expected) and len(found) == 9
    for r in found:
        assert (r.measured is None) == (r.trips == 0)
        if r.trips:
            assert r.measured == pytest.approx(expected[r.event_type, r.severity], rel=1e-6, abs=1e-6)
    assert any(r.trips for r in found) == (orders > 0)
