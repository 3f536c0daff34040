"""Staging: typed projections of the base tables.

Staging renames nothing and filters nothing; it fixes the column set of each
relation, rounds warehouse coordinates to grid integers and maps the legacy
disruption layout onto the canonical one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid.functions import minute_of_day, round_half_away

ORDER_COLUMNS = [
    "order_id",
    "created_at",
    "pickup_warehouse_id",
    "dropoff_cell_id",
    "items",
    "promised_at",
    "delivered_at",
    "status",
]

DISRUPTION_COLUMNS = [
    "event_id",
    "event_type",
    "severity",
    "starts_at",
    "ends_at",
    "affected_warehouse_id",
    "affected_cells",
]


def stage_warehouses(warehouses: DataFrame) -> DataFrame:
    """Five columns; lat (grid y) and lon (grid x) rounded half away from zero to int."""
    return warehouses.select(
        "warehouse_id",
        "name",
        round_half_away(F.col("lat")).alias("lat"),
        round_half_away(F.col("lon")).alias("lon"),
        "status",
    )


def stage_vehicles(vehicles: DataFrame) -> DataFrame:
    """Five columns, every vehicle kept whatever its status."""
    return vehicles.select("vehicle_id", "warehouse_id", "capacity", "base_speed_kmh", "status")


def stage_grid(grid_cells: DataFrame) -> DataFrame:
    """Four columns, closed and flooded cells kept."""
    return grid_cells.select("cell_id", "x", "y", "cell_status")


def stage_orders(orders: DataFrame) -> DataFrame:
    """The eight order columns plus minute_of_day of creation; repeats kept."""
    return orders.select(*ORDER_COLUMNS, minute_of_day(F.col("created_at")).alias("minute_of_day"))


def legacy_to_canonical(legacy: DataFrame) -> DataFrame:
    """Maps the older declared disruption layout onto the canonical one.

    priority becomes severity, event_start/event_end the validity interval
    and warehouse_id the affected warehouse; the legacy layout lists no cells.
    """
    return legacy.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("event_type"),
        F.col("priority").alias("severity"),
        F.col("event_start").alias("starts_at"),
        F.col("event_end").alias("ends_at"),
        F.col("warehouse_id").cast("bigint").alias("affected_warehouse_id"),
        F.lit(None).cast("array<bigint>").alias("affected_cells"),
    )


def stage_disruptions(disruptions: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """All disruptions in the canonical seven-column layout; repeats kept."""
    canonical = disruptions.select(*DISRUPTION_COLUMNS)
    if legacy is None:
        return canonical
    return canonical.unionByName(legacy_to_canonical(legacy))


def distinct_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Orders with exact repeated rows counted once, projected to `columns`.

    Order rows that share an order_id are copies of one another, so the
    distinct rows of (order_id, any other columns) are exactly the distinct
    orders projected to those columns. Naming only the columns a job needs
    lets the Parquet scan read just those. order_id is always kept. The
    map-side partial aggregation collapses copies before the shuffle, so a
    row repeated very many times costs no more than its distinct rows.
    """
    cols = ORDER_COLUMNS if columns is None else list(dict.fromkeys(["order_id", *columns]))
    return orders.select(*cols).distinct()


def distinct_disruptions(staged: DataFrame) -> DataFrame:
    """Staged disruptions with exact repeats counted once."""
    return staged.distinct()
