"""Generated dimensions: a service-area grid and a standard fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropgrid import config


def grid_dimension(spark: SparkSession, x: tuple[int, int] = (-5, 4), y: tuple[int, int] = (-5, 4)) -> DataFrame:
    """One 'open' cell per (x, y) of a rectangular service area, bounds inclusive.

    cell_id = (x - x_min) * ny + (y - y_min) + 1, so ids run from 1 in x-major
    order. The cells come from spark.range and are generated in parallel.
    """
    nx, ny = x[1] - x[0] + 1, y[1] - y[0] + 1
    ids = spark.range(nx * ny)
    return ids.select(
        (F.col("id") + 1).cast("bigint").alias("cell_id"),
        (F.floor(F.col("id") / ny) + x[0]).cast("int").alias("x"),
        (F.col("id") % ny + y[0]).cast("int").alias("y"),
        F.lit("open").alias("cell_status"),
    )


def fleet_roster(
    warehouses: DataFrame,
    size: int = config.FLEET_SIZE,
    capacity: int = config.FLEET_CAPACITY,
    speed_kmh: int = config.FLEET_SPEED_KMH,
) -> DataFrame:
    """`size` identical active vehicles per warehouse, id (warehouse_id - 1) * size + slot."""
    slots = warehouses.select("warehouse_id", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("_slot"))
    return slots.select(
        ((F.col("warehouse_id") - 1) * size + F.col("_slot")).cast("bigint").alias("vehicle_id"),
        "warehouse_id",
        F.lit(capacity).cast("int").alias("capacity"),
        F.lit(speed_kmh).cast("int").alias("base_speed_kmh"),
        F.lit("active").alias("status"),
    )
