"""Shortest drives over the grid, around cells that cannot be entered."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import as_of_literal
from dropgrid.operators.disruptions import is_active_expr
from dropgrid.operators.fleet import placed_orders

#: A search holds the whole map; a larger one has to be split by region first.
MOST_CELLS = 20_000_000


def open_cells(grid: DataFrame, disruptions: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """(x, y) of the cells that vehicles can enter at `as_of`: open ones that no active closure lists."""
    closures = disruptions.filter((F.col("event_type") == config.ROUTE_CLOSED) & is_active_expr(as_of_literal(as_of)))
    closed = closures.select(F.explode("affected_cells").alias("cell_id")).distinct()
    passable = grid.filter(F.lower(F.trim("cell_status")) == "open")
    return passable.join(closed, "cell_id", "left_anti").select("x", "y").distinct()


def drive_lengths(free: np.ndarray, start: tuple[int, int]) -> np.ndarray:
    """Steps from `start` to every cell of a map whose border is not free; -1 where no way leads.

    A search by breadth: all cells reached with one more step are found at once, by
    moving the last ones found one cell to each side.
    """
    steps = np.full(free.shape, -1, np.int32)
    steps[start] = 0
    # Cells are visited by their place in the flattened map.
    flat, known, width = free.ravel(), steps.ravel(), free.shape[1]
    front, step = np.array([start[0] * width + start[1]]), 0
    while len(front):
        step += 1
        beside = np.unique(np.concatenate([front - width, front + width, front - 1, front + 1]))
        front = beside[flat[beside] & (known[beside] < 0)]
        known[front] = step
    return steps


def road_detours(
    orders: DataFrame, warehouses: DataFrame, grid: DataFrame, disruptions: DataFrame, as_of=config.DEFAULT_AS_OF
) -> DataFrame:
    """Per warehouse and drop-off cell that share an order: orders, and the direct and the shortest drivable distance.

    Vehicles can always leave their warehouse, also where its own cell is
    closed or missing. road_km is null where no way leads.
    """
    pairs = placed_orders(orders, warehouses, grid).groupBy("warehouse_id", "wh_lon", "wh_lat", F.col("dropoff_cell_id").alias("cell_id"), "x", "y")
    cells = F.array_agg(F.struct("cell_id", "x", "y", "orders"))
    targets = pairs.agg(F.count("*").alias("orders")).groupBy("warehouse_id", "wh_lon", "wh_lat").agg(cells.alias("cells"))
    free = open_cells(grid, disruptions, as_of)
    if free.count() > MOST_CELLS:
        raise ValueError(f"the map has more than {MOST_CELLS} open cells: search it region by region")
    # The map is one row, which every search reads.
    one_map = free.agg(F.array_agg("x").alias("open_x"), F.array_agg("y").alias("open_y"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                targets = pd.DataFrame(list(row.cells))
                xs, ys = np.append(row.open_x, row.wh_lon).astype(int), np.append(row.open_y, row.wh_lat).astype(int)
                # One closed cell around all others, so that no step leaves the map.
                left, low = min(xs.min(), targets.x.min()) - 2, min(ys.min(), targets.y.min()) - 2
                free = np.zeros((max(xs.max(), targets.x.max()) - left + 3, max(ys.max(), targets.y.max()) - low + 3), bool)
                free[xs[:-1] - left, ys[:-1] - low] = True
                steps = drive_lengths(free, (xs[-1] - left, ys[-1] - low))[targets.x - left, targets.y - low]
                yield pd.DataFrame({
                    "warehouse_id": row.warehouse_id, "cell_id": targets.cell_id, "orders": targets.orders,
                    "direct_km": (targets.x - row.wh_lon).abs() + (targets.y - row.wh_lat).abs(),
                    "road_km": pd.array(steps, "Int64").copy(),
                }).assign(road_km=lambda found: found.road_km.mask(found.road_km < 0))

    searches = targets.repartition("warehouse_id").join(F.broadcast(one_map), how="cross")
    return searches.mapInPandas(search, "warehouse_id long, cell_id long, orders long, direct_km long, road_km long")
