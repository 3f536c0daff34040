"""Dispatch, travel and arrival estimates, and the SLA fact.

Orders are numbered within their pickup warehouse by creation time, handed
to the warehouse's vehicle slots round robin, placed on the grid, given a
repeatable preparation estimate, and then delayed by the disruptions in
force at the chosen instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import add_minutes, as_of_literal, minute_floor, prep_minutes_expr
from dropgrid.operators.disruptions import Effects, attach_effects, effects_at
from dropgrid.operators.staging import (
    distinct_disruptions,
    distinct_orders,
    stage_disruptions,
    stage_grid,
    stage_vehicles,
    stage_warehouses,
)
from dropgrid.session import materialize

TRIP_COLUMNS = [
    "order_id",
    "created_at",
    "promised_at",
    "pickup_warehouse_id",
    "dropoff_cell_id",
    "items",
    "seq_in_wh",
    "vehicle_index",
    "vehicle_id",
    "x",
    "y",
    "wh_lat",
    "wh_lon",
    "base_speed_kmh",
    "dist_km",
    "base_travel_min",
    "prep_min",
    "as_of",
    "depot_prep_penalty_min",
    "weather_mult",
    "route_penalty_min",
    "total_prep_min",
    "trip_start_at",
    "travel_min",
    "expected_delivery_at",
    "status_asof",
]

# Order columns the trip fact uses; status and delivered_at play no part.
DISPATCH_COLUMNS = ["order_id", "created_at", "pickup_warehouse_id", "dropoff_cell_id", "items", "promised_at"]

SLA_COLUMNS = [
    "order_id",
    "pickup_warehouse_id",
    "dropoff_cell_id",
    "items",
    "created_at",
    "promised_at",
    "total_prep_min",
    "trip_start_at",
    "travel_min",
    "expected_delivery_at",
    "status_asof",
    "sla_met",
]


def _sequence_by_range(known: DataFrame, partitions: int | None = None) -> DataFrame:
    """Numbering that stays balanced however the orders are skewed.

    Orders are range-partitioned on (warehouse, created_at, order_id), so
    even a single instant holding many orders is split across tasks by
    order_id. The partitioned rows are checkpointed with their partition
    index, so every branch below sees the same partitions; each task then
    numbers its own rows of each warehouse, and an offset per (partition,
    warehouse), the running sum of the counts of earlier partitions, makes
    the numbers global. Range partitioning samples its input and the
    checkpoint writes it once, so this costs more than the bucketed way.
    """
    spark = known.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["pickup_warehouse_id", "created_at", "order_id"]
    ordered = known.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    stored = materialize(ordered.withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid", "pickup_warehouse_id").orderBy("created_at", "order_id")
    ranked = stored.withColumn("_r", F.row_number().over(local))
    counts = stored.groupBy("_pid", "pickup_warehouse_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("pickup_warehouse_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "pickup_warehouse_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = ranked.join(offsets, ["_pid", "pickup_warehouse_id"], "inner")
    return out.withColumn("seq_in_wh", (F.col("_off") + F.col("_r")).cast("bigint")).drop("_pid", "_r", "_off")


def sequence_orders(orders: DataFrame, warehouses: DataFrame, numbering: str = "bucketed") -> DataFrame:
    """Numbers each warehouse's orders from 1 by (created_at, order_id).

    `orders` should already be free of exact repeats; `warehouses` is
    staged (integer lat and lon). Orders of unknown warehouses are dropped.
    Adds wh_lat, wh_lon and seq_in_wh to the order columns.

    A single window over a warehouse would sort all its orders in one task,
    and one warehouse may hold a large share of all orders. The numbering is
    therefore done in two phases: orders are counted per (warehouse,
    minute), a running sum over those small counts gives each minute's
    offset, and row_number runs only within a (warehouse, minute) bucket.
    The buckets spread a hot warehouse over every task. A single minute
    holding a large share of all orders would still be numbered in one
    task; numbering='range' splits any such group (see _sequence_by_range).
    """
    wh = warehouses.select(
        F.col("warehouse_id").alias("pickup_warehouse_id"),
        F.col("lat").alias("wh_lat"),
        F.col("lon").alias("wh_lon"),
    )
    if numbering == "range":
        return _sequence_by_range(orders.join(wh, "pickup_warehouse_id", "inner"))
    if numbering != "bucketed":
        raise ValueError(f"numbering must be 'bucketed' or 'range': {numbering}")
    known = orders.join(wh, "pickup_warehouse_id", "inner").withColumn("_bucket", minute_floor(F.col("created_at")))
    # Stating the join keys' NOT NULL filter once keeps the counting and the
    # numbering branch identical, so Spark reuses one shuffle for both.
    known = known.filter(F.col("_bucket").isNotNull())
    counts = known.groupBy("pickup_warehouse_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("pickup_warehouse_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "pickup_warehouse_id",
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("pickup_warehouse_id", "_bucket").orderBy("created_at", "order_id")
    ranked = known.join(offsets, ["pickup_warehouse_id", "_bucket"], "inner")
    seq = (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    return ranked.withColumn("seq_in_wh", seq).drop("_bucket", "_offset")


def assign_vehicles(sequenced: DataFrame, fleet_size: int = config.FLEET_SIZE) -> DataFrame:
    """Round robin over the warehouse's `fleet_size` vehicle slots.

    vehicle_index = (seq_in_wh - 1) % fleet_size + 1 and
    vehicle_id = (pickup_warehouse_id - 1) * fleet_size + vehicle_index,
    whether or not that vehicle exists.
    """
    idx = ((F.col("seq_in_wh") - 1) % fleet_size + 1).cast("bigint")
    vid = ((F.col("pickup_warehouse_id") - 1) * fleet_size + idx).cast("bigint")
    return sequenced.withColumns({"vehicle_index": idx, "vehicle_id": vid})


def enrich_trips(assigned: DataFrame, grid: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Attaches drop-off x, y and vehicle speed; drops unknown cells and vehicles.

    Dropped orders keep having used their slot: numbering happened before.
    """
    cells = grid.select(F.col("cell_id").alias("dropoff_cell_id"), "x", "y")
    fleet = vehicles.select("vehicle_id", "base_speed_kmh")
    return assigned.join(cells, "dropoff_cell_id", "inner").join(fleet, "vehicle_id", "inner")


def travel_baseline(trips: DataFrame, min_per_km: int = config.MIN_PER_KM) -> DataFrame:
    """dist_km: Manhattan grid distance; base_travel_min = min_per_km * dist_km."""
    dist = (F.abs(F.col("x") - F.col("wh_lon")) + F.abs(F.col("y") - F.col("wh_lat"))).cast("bigint")
    return trips.withColumns({"dist_km": dist, "base_travel_min": (dist * min_per_km).cast("bigint")})


def prep_minutes(df: DataFrame, signed: bool = True) -> DataFrame:
    """Adds prep_min from the hash of order_id (-5..15 signed, 5..15 unsigned)."""
    return df.withColumn("prep_min", prep_minutes_expr(F.col("order_id"), signed))


def trip_timeline(trips: DataFrame) -> DataFrame:
    """Adds total_prep_min, trip_start_at, travel_min and expected_delivery_at.

    travel_min = ceil(base_travel_min * weather_mult) + route_penalty_min with
    exact decimal arithmetic before the ceiling.
    """
    total_prep = (F.col("prep_min") + F.col("depot_prep_penalty_min")).cast("int")
    travel = (F.ceil(F.col("base_travel_min") * F.col("weather_mult")) + F.col("route_penalty_min")).cast("int")
    out = trips.withColumns({"total_prep_min": total_prep, "travel_min": travel})
    out = out.withColumn("trip_start_at", add_minutes(F.col("created_at"), F.col("total_prep_min")))
    return out.withColumn("expected_delivery_at", add_minutes(F.col("trip_start_at"), F.col("travel_min")))


def delivery_status(trips: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """status_asof: 'delivered' when expected_delivery_at <= as_of, else 'in_progress'."""
    t = as_of_literal(as_of)
    status = F.when(F.col("expected_delivery_at") <= t, F.lit("delivered")).otherwise(F.lit("in_progress"))
    return trips.withColumn("status_asof", status)


def dispatched_trips(
    orders: DataFrame,
    warehouses: DataFrame,
    grid: DataFrame,
    vehicles: DataFrame,
    fleet_size: int = config.FLEET_SIZE,
    min_per_km: int = config.MIN_PER_KM,
    signed: bool = True,
    numbering: str = "bucketed",
    columns: list[str] = DISPATCH_COLUMNS,
) -> DataFrame:
    """The instant-independent part of a trip: number, vehicle, place, distance, prep.

    `orders` are raw orders, of which `columns` are kept; repeats are removed here. Nothing in this
    relation depends on the clock, so it can be computed once and shared by
    many instants.
    """
    seq = sequence_orders(distinct_orders(orders, columns), stage_warehouses(warehouses), numbering)
    trips = enrich_trips(assign_vehicles(seq, fleet_size), stage_grid(grid), stage_vehicles(vehicles))
    return prep_minutes(travel_baseline(trips, min_per_km), signed)


def trips_at(dispatched: DataFrame, effects: Effects, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Applies the effects in force at `as_of` and derives the timeline and status."""
    with_fx = attach_effects(dispatched, effects).withColumn("as_of", as_of_literal(as_of))
    return delivery_status(trip_timeline(with_fx), as_of).select(*TRIP_COLUMNS)


def vehicle_trips(
    warehouses: DataFrame,
    grid: DataFrame,
    vehicles: DataFrame,
    orders: DataFrame,
    disruptions: DataFrame,
    legacy: DataFrame | None = None,
    as_of=config.DEFAULT_AS_OF,
    signed: bool = True,
    include_future: bool = True,
    numbering: str = "bucketed",
    fleet_size: int = config.FLEET_SIZE,
    min_per_km: int = config.MIN_PER_KM,
) -> DataFrame:
    """The 26-column trip fact at `as_of`, one row per kept order.

    With include_future=False only orders placed no later than `as_of` are
    used; their numbers are unchanged because later orders are numbered
    after them. numbering='range' balances numbering under extreme skew.
    """
    if not include_future:
        orders = orders.filter(F.col("created_at") <= as_of_literal(as_of))
    dispatched = dispatched_trips(
        orders, warehouses, grid, vehicles, fleet_size=fleet_size, min_per_km=min_per_km, signed=signed, numbering=numbering
    )
    staged = distinct_disruptions(stage_disruptions(disruptions, legacy))
    return trips_at(dispatched, effects_at(staged, as_of), as_of)


def sla_met_expr(sla_minutes: int = config.SLA_MINUTES):
    """expected_delivery_at - created_at <= sla_minutes, in whole minutes."""
    return (F.col("total_prep_min") + F.col("travel_min")) <= sla_minutes


def order_sla(trips: DataFrame, sla_minutes: int = config.SLA_MINUTES) -> DataFrame:
    """The 12-column order fact with sla_met; promised and delivered times are ignored.

    expected_delivery_at - created_at is exactly total_prep_min + travel_min
    minutes, so the comparison stays in integers.
    """
    return trips.withColumn("sla_met", sla_met_expr(sla_minutes)).select(*SLA_COLUMNS)
