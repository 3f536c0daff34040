"""The per-cell, per-hour demand map against a count in plain Python."""

import datetime as dt
import tempfile
from collections import defaultdict

from dropgrid import jobs
from tests import golden as G

UNKNOWN_CELL = 999

# order_id, created_at, warehouse, cell, items; order 1 appears twice as an exact copy.
ROWS = [
    (1, G.at(8, 10), 1, G.cell(0, 0), 2),
    (1, G.at(8, 10), 1, G.cell(0, 0), 2),
    (2, G.at(8, 59), 2, G.cell(0, 0), None),
    (3, G.at(9, 0), 1, G.cell(0, 0), 3),
    (4, G.at(8, 20), 3, None, 1),
    (5, G.at(23, 59), 1, UNKNOWN_CELL, 4),
    (6, G.at(0, 0) + dt.timedelta(days=1), 2, G.cell(1, -2), 1),
]
ORDERS = [(o, c, w, g, i, c + dt.timedelta(minutes=30), None, "assigned") for o, c, w, g, i in ROWS]


def brute_force():
    positions = {cid: (x, y) for cid, x, y, _ in G.GRID}
    seen = {}
    for o, c, _, g, i in ROWS:
        seen[o] = (c, g, i)
    orders, items = defaultdict(int), defaultdict(lambda: None)
    for c, g, i in seen.values():
        key = (g, c.hour)
        orders[key] += 1
        if i is not None:
            items[key] = (items[key] or 0) + i
    return {
        (g, *positions.get(g, (None, None)), h, n, items[(g, h)])
        for (g, h), n in orders.items()
    }


def test_cell_demand_matches_brute_force(spark):
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-cells-"), orders=ORDERS)
    df = jobs.cell_demand(spark, folder)
    assert df.columns == ["dropoff_cell_id", "x", "y", "hour_of_day", "orders", "items"]
    got = {tuple(r) for r in df.collect()}
    assert got == brute_force()
    assert (G.cell(0, 0), 0, 0, 8, 2, 2) in got
    assert (None, None, None, 8, 1, 1) in got
    assert (UNKNOWN_CELL, None, None, 23, 1, 4) in got
