"""Delivery zones of nearly equal work.

A warehouse's drop-off cells are cut in two again and again, each time across
the longer side of the part, where half of the part's orders lie on either side.
Orders are added up by cell first, so the cuts handle cells only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropgrid.operators.staging import distinct_orders, stage_grid, stage_warehouses


def draw_zones(orders: DataFrame, warehouses: DataFrame, grid: DataFrame, cuts: int = 3) -> DataFrame:
    """(warehouse_id, cell_id, zone, orders) for every cell that a warehouse delivers to; 2 to the power of `cuts` zones.

    The low side of a cut takes the fewest first cells that hold at least half
    of the part's orders. A part of a single cell leaves the high side empty.
    """
    counts = distinct_orders(orders, ["pickup_warehouse_id", "dropoff_cell_id"])
    counts = counts.groupBy(F.col("pickup_warehouse_id").alias("warehouse_id"), F.col("dropoff_cell_id").alias("cell_id")).agg(F.count("*").alias("orders"))
    cells = counts.join(stage_warehouses(warehouses).select("warehouse_id"), "warehouse_id").join(stage_grid(grid).select("cell_id", "x", "y"), "cell_id")
    # Dealt by warehouse once; all cuts keep to this partitioning.
    cells = cells.repartition("warehouse_id").withColumn("part", F.lit(0))
    part = Window.partitionBy("warehouse_id", "part")
    width = lambda side: F.max(side).over(part) - F.min(side).over(part)
    for _ in range(cuts):
        cells = cells.withColumns({"wide": width("x") >= width("y"), "half": F.sum("orders").over(part) / 2})
        cells = cells.withColumns({"along": F.when(F.col("wide"), F.col("x")).otherwise(F.col("y")), "across": F.when(F.col("wide"), F.col("y")).otherwise(F.col("x"))})
        before = part.orderBy("along", "across", "cell_id").rowsBetween(Window.unboundedPreceding, -1)
        high = F.coalesce(F.sum("orders").over(before), F.lit(0)) >= F.col("half")
        cells = cells.withColumn("part", F.col("part") * 2 + high.cast("int"))
    return cells.select("warehouse_id", "cell_id", (F.col("part") + 1).alias("zone"), "orders")
