"""Per-vehicle load on the golden day, with one order too large for its vehicle."""

import tempfile
from decimal import Decimal

from dropgrid import jobs
from tests import golden as G

# Order 9 is placed at 09:00 for a far cell, so it is still under way at 09:00,
# and holds more items than any vehicle's capacity of 10.
BIG = (9, G.at(9, 0), 1, 1, 12, G.at(9, 30), None, "assigned")


def test_vehicle_load_matches_trips(spark):
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-load-"), orders=G.ORDERS + [BIG])
    df = jobs.vehicle_load(spark, folder, G.AS_OF)
    assert df.columns == [
        "vehicle_id", "warehouse_id", "capacity", "trips", "pending_trips", "pending_items", "load_ratio", "over_capacity"
    ]
    got = {r.vehicle_id: tuple(r)[1:] for r in df.collect()}

    trips = jobs.vehicle_trips(spark, folder, G.AS_OF).collect()
    expected = {}
    for vid, wh, cap, _, _ in G.VEHICLES:
        mine = [t for t in trips if t.vehicle_id == vid]
        pending = [t for t in mine if t.status_asof == "in_progress"]
        items = sum(t.items or 0 for t in pending)
        ratio = (Decimal(items) / Decimal(cap)).quantize(Decimal("0.0001"))
        expected[vid] = (wh, cap, len(mine), len(pending), items, ratio, items > cap)
    assert got == expected

    assert got[4] == (1, 10, 1, 1, 12, Decimal("1.2000"), True)
    assert got[24] == (3, 10, 0, 0, 0, Decimal("0.0000"), False)
