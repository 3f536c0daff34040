"""Dispatch to vehicles that are really free.

Which vehicle takes an order depends on all earlier orders of its warehouse, so
a warehouse is worked through in time order by one task. That task holds its
vehicles, not its orders: rows stream past sorted, the vehicles of a warehouse
first, its orders after them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.operators.staging import distinct_orders, stage_grid, stage_warehouses
from dropgrid.operators.trips import prep_minutes, travel_baseline

MINUTE = 60_000_000
#: Before any time: unused vehicles come before all others.
NEVER_USED = -(2**63)
RUNS = "order_id long, warehouse_id long, vehicle_id long, depart_at timestamp_ntz, arrive_at timestamp_ntz, sla_met boolean"


def placed_orders(orders: DataFrame, warehouses: DataFrame, grid: DataFrame, *columns: str) -> DataFrame:
    """Distinct orders of known warehouses to known cells, with both positions (wh_lon, wh_lat and x, y)."""
    known = stage_warehouses(warehouses).select("warehouse_id", F.col("lat").alias("wh_lat"), F.col("lon").alias("wh_lon"))
    cells = stage_grid(grid).select(F.col("cell_id").alias("dropoff_cell_id"), "x", "y")
    placed = distinct_orders(orders, ["pickup_warehouse_id", "dropoff_cell_id", *columns])
    return placed.withColumnRenamed("pickup_warehouse_id", "warehouse_id").join(known, "warehouse_id").join(cells, "dropoff_cell_id")


def simulate_fleet(
    orders: DataFrame, warehouses: DataFrame, grid: DataFrame, vehicles: DataFrame, sla_minutes: int = config.SLA_MINUTES
) -> DataFrame:
    """One row per order of a warehouse that has vehicles: its vehicle, departure, arrival and whether the SLA is met.

    Orders are served by created_at, then order_id, each by the vehicle that is
    free earliest; unused vehicles come first, then the smaller vehicle_id. A
    vehicle leaves once the order is prepared and is back after the way there and back.
    """
    trips = prep_minutes(travel_baseline(placed_orders(orders, warehouses, grid, "created_at")))
    events = trips.select("warehouse_id", "created_at", F.col("order_id").alias("id"), "prep_min", "base_travel_min")
    fleet = vehicles.select(
        "warehouse_id", F.lit(None).cast("timestamp_ntz").alias("created_at"), F.col("vehicle_id").alias("id"),
        F.lit(0).alias("prep_min"), F.lit(0).cast("long").alias("base_travel_min"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warehouse, free = None, []
        for batch in batches:
            ids, homes, used, departs, arrives, met = [], [], [], [], [], []
            columns = [batch["warehouse_id"], batch["created_at"].cast(pa.int64()), *(batch[c] for c in ("id", "prep_min", "base_travel_min"))]
            for home, created, number, prep, travel in zip(*(column.to_pylist() for column in columns)):
                if home != warehouse:
                    warehouse, free = home, []
                if created is None:
                    heapq.heappush(free, (NEVER_USED, number))
                elif free:
                    since, vehicle = free[0]
                    depart = max(created + prep * MINUTE, since)
                    arrive = depart + travel * MINUTE
                    heapq.heapreplace(free, (arrive + travel * MINUTE, vehicle))
                    ids.append(number), homes.append(home), used.append(vehicle)
                    departs.append(depart), arrives.append(arrive), met.append(arrive - created <= sla_minutes * MINUTE)
            time = pa.timestamp("us")
            values = [*(pa.array(c, pa.int64()) for c in (ids, homes, used)), pa.array(departs, time), pa.array(arrives, time), pa.array(met, pa.bool_())]
            yield pa.RecordBatch.from_arrays(values, [column.split()[0] for column in RUNS.split(", ")])

    by_time = ["warehouse_id", F.asc_nulls_first("created_at"), "id"]
    return events.unionByName(fleet).repartition("warehouse_id").sortWithinPartitions(*by_time).mapInArrow(run, RUNS)
