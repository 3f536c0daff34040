"""Delivery tours with several stops, planned for each warehouse and quarter hour.

A tour begins at the order nearest to the warehouse, so orders are put in that
sequence once. It goes on to the nearest order that still fits. This is usually
found by looking at the cells around the last stop, ring by ring. Where the next
stop is far away, all orders that fit are compared at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid.functions import minute_floor
from dropgrid.operators.fleet import placed_orders

STOPS = "order_id long, warehouse_id long, wave_at timestamp_ntz, tour_no int, stop_no int, leg_km long"

#: The number of a cell is its x times this, plus its y.
ROW = 2**40
#: The position of an order that is on a tour: far from any other.
GONE = 2**40


def ring(km: int) -> list[int]:
    """What to add to a cell's number for the cells at distance `km`."""
    sides = [((i, km - i), (km - i, -i), (-i, i - km), (i - km, i)) for i in range(km)]
    return [x * ROW + y for side in sides for x, y in side] or [0]


#: The rings to look at before all orders are compared: some 300 cells.
RINGS = [ring(km) for km in range(13)]


class SameSize:
    """The positions of the orders with the same number of items, by id."""

    def __init__(self, numbers: np.ndarray, x: np.ndarray, y: np.ndarray):
        self.numbers, self.x, self.y, self.left = numbers, x[numbers], y[numbers], len(numbers)

    def take(self, number: int) -> None:
        self.x[np.searchsorted(self.numbers, number)] = GONE
        self.left -= 1
        if 2 * self.left < len(self.x):
            rest = self.x != GONE
            self.numbers, self.x, self.y = self.numbers[rest], self.x[rest], self.y[rest]

    def nearest(self, x: int, y: int) -> tuple[int, int]:
        """(distance, number) of the nearest order, from comparing all."""
        km = np.abs(self.x - x) + np.abs(self.y - y)
        i = km.argmin()
        return int(km[i]), int(self.numbers[i])


class Wave:
    """The orders of one warehouse and quarter hour that are on no tour yet, numbered by id."""

    def __init__(self, orders: list[tuple[int, int, int, int]]):
        self.ids, self.xs, self.ys, self.items = zip(*sorted(orders))
        self.x, self.y, items = (np.array(values, np.int64) for values in (self.xs, self.ys, self.items))
        self.sizes = {int(size): SameSize(np.flatnonzero(items == size), self.x, self.y) for size in np.unique(items)}
        # Each cell's orders by size, the smallest id last.
        self.cells: dict[int, dict[int, list[int]]] = {}
        for number in range(len(orders) - 1, -1, -1):
            cell = self.cells.setdefault(self.xs[number] * ROW + self.ys[number], {})
            cell.setdefault(self.items[number], []).append(number)

    def nearest(self, x: int, y: int, room: int) -> tuple[int, int] | None:
        """(distance, number) of the nearest order of at most `room` items, ties to the smaller id."""
        fitting = [same for size, same in self.sizes.items() if size <= room]
        left, cell = sum(same.left for same in fitting), x * ROW + y
        for km, around in enumerate(RINGS):
            if 2 * km * km > left:
                break
            near = [self.cells[cell + step] for step in around if cell + step in self.cells]
            if found := [numbers[-1] for sizes in near for size, numbers in sizes.items() if size <= room]:
                return km, min(found)
        return min((same.nearest(x, y) for same in fitting), default=None)

    def take(self, number: int) -> None:
        """Removes an order, the first of its cell and size."""
        cell, size = self.xs[number] * ROW + self.ys[number], self.items[number]
        self.cells[cell][size].pop()
        if not self.cells[cell][size]:
            del self.cells[cell][size]
        if not self.cells[cell]:
            del self.cells[cell]
        self.sizes[size].take(number)
        if not self.sizes[size].left:
            del self.sizes[size]

    def tours(self, home: tuple[int, int], capacity: int) -> Iterator[tuple[int, int, int, int]]:
        """(order id, tour, stop, distance from the stop before) until no order is left."""
        from_home = np.abs(self.x - home[0]) + np.abs(self.y - home[1])
        tour, used = 0, bytearray(len(self.ids))
        # The first order of a tour fits whatever its size.
        for first in np.argsort(from_home, kind="stable").tolist():
            if used[first]:
                continue
            tour, stop, load, found = tour + 1, 0, 0, (int(from_home[first]), first)
            while found:
                km, number = found
                self.take(number)
                used[number], stop, load = 1, stop + 1, load + self.items[number]
                yield self.ids[number], tour, stop, km
                found = self.nearest(self.xs[number], self.ys[number], capacity - load)


def plan_tours(orders: DataFrame, warehouses: DataFrame, grid: DataFrame, capacity: int = 10) -> DataFrame:
    """One row per order with its wave, tour and stop. Items that are not known count as none."""
    minute = minute_floor(F.col("created_at"))
    wave = minute - F.make_dt_interval(F.lit(0), F.lit(0), F.minute("created_at") % 15)
    stops = placed_orders(orders, warehouses, grid, "created_at", "items").select(
        "warehouse_id", wave.alias("wave_at"), "order_id", "x", "y", F.coalesce("items", F.lit(0)).alias("items"), "wh_lon", "wh_lat"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in STOPS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.timestamp("us"), pa.int32(), pa.int32(), pa.int64()]
        key, home, wave = None, None, []

        def planned() -> list[tuple]:
            return [(order, *key, tour, stop, km) for order, tour, stop, km in Wave(wave).tours(home, capacity)]

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)], names)

        for batch in batches:
            done = []
            times = batch["wave_at"].cast(pa.int64()).to_pylist()
            for warehouse, at, *order, lon, lat in zip(batch["warehouse_id"].to_pylist(), times, *(c.to_pylist() for c in batch.columns[2:])):
                if key != (warehouse, at):
                    done += planned() if wave else []
                    key, home, wave = (warehouse, at), (lon, lat), []
                wave.append(tuple(order))
            yield as_batch(done)
        yield as_batch(planned() if wave else [])

    return stops.repartition("warehouse_id", "wave_at").sortWithinPartitions("warehouse_id", "wave_at").mapInArrow(run, STOPS)
