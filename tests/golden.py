"""A small hand-checked delivery day, written as Parquet tables for the jobs.

Three warehouses on a 10 x 10 grid, 24 vehicles, eight orders and seven
disruptions placed on the time and SLA boundaries. All rows are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from dropgrid.sources.tables import SCHEMAS

DAY = dt.date(2025, 1, 1)
AS_OF = "2025-01-01 09:00:00"


def at(hh: int, mm: int) -> dt.datetime:
    return dt.datetime(DAY.year, DAY.month, DAY.day, hh, mm)


def cell(x: int, y: int) -> int:
    return (x + 5) * 10 + (y + 5) + 1


WAREHOUSES = [
    (1, "North", Decimal("1"), Decimal("0"), "active"),
    (2, "Centre", Decimal("0"), Decimal("0"), "active"),
    (3, "South", Decimal("-1"), Decimal("0"), "active"),
]
GRID = [(cell(x, y), x, y, "open") for x in range(-5, 5) for y in range(-5, 5)]
VEHICLES = [(v, (v - 1) // 8 + 1, 10, 30, "active") for v in range(1, 25)]
DISRUPTIONS = [
    (1, "depot_down", "high", at(8, 30), at(9, 15), 3, None),
    (2, "depot_down", "low", at(8, 0), at(10, 0), 3, None),
    (3, "weather_slowdown", "low", at(8, 0), at(9, 0), None, None),
    (4, "weather_slowdown", "high", at(9, 0), at(10, 0), 2, None),
    (5, "route_closed", "medium", at(8, 0), at(10, 0), 2, [1, 100]),
    (6, "congestion", "low", at(8, 0), at(10, 0), None, None),
    (7, "depot_down", "high", at(10, 0), at(11, 0), 1, None),
]
ORDER_ROWS = [  # order_id, created_at, warehouse, cell, items
    (1, at(7, 0), 1, 56, 2),
    (2, at(8, 10), 1, 1, 3),
    (3, at(8, 10), 1, 57, 1),
    (4, at(8, 41), 2, 79, 4),
    (5, at(6, 59), 2, 100, 5),
    (6, at(8, 50), 3, 55, 2),
    (7, at(9, 0), 3, 56, 1),
    (8, at(9, 30), 1, 67, 5),
]
ORDERS = [(o, c, w, g, i, c + dt.timedelta(minutes=30), None, "assigned") for o, c, w, g, i in ORDER_ROWS]

# order_id: seq_in_wh, vehicle_id, dist_km, prep_min, total_prep_min, travel_min,
#           trip_start_at, expected_delivery_at, status_asof, sla_met
EXPECTED_TRIPS = {
    1: (1, 1, 1, -5, -5, 3, at(6, 55), at(6, 58), "delivered", True),
    2: (2, 2, 11, 5, 5, 45, at(8, 15), at(9, 0), "delivered", False),
    3: (3, 3, 0, 5, 5, 0, at(8, 15), at(8, 15), "delivered", True),
    4: (2, 10, 5, 5, 5, 14, at(8, 46), at(9, 0), "delivered", True),
    5: (1, 9, 8, -3, -3, 43, at(6, 56), at(7, 39), "delivered", True),
    6: (1, 17, 0, 5, 45, 0, at(9, 35), at(9, 35), "in_progress", True),
    7: (2, 18, 1, 3, 43, 3, at(9, 43), at(9, 46), "in_progress", False),
    8: (4, 4, 1, 0, 0, 3, at(9, 30), at(9, 33), "in_progress", True),
}

# warehouse_id: prep_min_avg, route_min_avg, sla_rate, pending_items, nominal_capacity, utilization
EXPECTED_KPIS = {
    1: (Decimal("1.25"), Decimal("12.75"), Decimal("0.7500"), 5, 80, Decimal("0.0625")),
    2: (Decimal("1.00"), Decimal("28.50"), Decimal("1.0000"), 0, 80, Decimal("0.0000")),
    3: (Decimal("44.00"), Decimal("1.50"), Decimal("0.5000"), 3, 80, Decimal("0.0375")),
}


def write_tables(spark, folder: str, disruptions=DISRUPTIONS, orders=ORDERS, extra_cells=()) -> str:
    """Writes the golden tables under `folder` and returns it."""
    data = {
        "warehouses": WAREHOUSES,
        "grid_cells": GRID + list(extra_cells),
        "vehicles": VEHICLES,
        "delivery_orders": orders,
        "disruptions": disruptions,
        "legacy_disruptions": [],
        "clock_ticks": [(1, at(9, 0), "adhoc"), (2, at(9, 30), "adhoc"), (3, at(23, 30), "adhoc"), (4, at(7, 0), "hourly")],
        "csv_drop_lines": [],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
