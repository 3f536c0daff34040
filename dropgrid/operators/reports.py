"""Reports over the trip fact: SLA thresholds, disruption exposure and delay,
delivery-time quantiles and drop-off reach.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import band_weight, exact_mean, exact_ratio
from dropgrid.session import materialize


def sla_threshold_sweep(trips: DataFrame, thresholds: Sequence[int] = (30, 45, 60)) -> DataFrame:
    """Per pickup warehouse and threshold: trips, trips within it, and the rate.

    One aggregation pass counts every threshold at once; the thresholds are
    then unpivoted into rows.
    """
    dur = F.col("total_prep_min") + F.col("travel_min")
    aggs = [F.count(F.lit(1)).alias("trips")] + [F.count_if(dur <= th).alias(f"met_{th}") for th in thresholds]
    per_wh = trips.groupBy(F.col("pickup_warehouse_id").alias("warehouse_id")).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(th).cast("int").alias("threshold_min"), F.col(f"met_{th}").alias("met")) for th in thresholds])
    long = per_wh.select("warehouse_id", "trips", F.explode(pairs).alias("_p"))
    return long.select(
        "warehouse_id",
        "_p.threshold_min",
        "trips",
        F.col("_p.met").cast("bigint").alias("met"),
        exact_ratio(F.col("_p.met"), F.col("trips"), 4).alias("sla_rate"),
    )


def disruption_exposure(trips: DataFrame, impacts: DataFrame) -> DataFrame:
    """Trips and items each active, effective disruption touches.

    Trips are reduced once to totals per warehouse and drop-off cell, which
    are stored. From them come the totals per scope (each warehouse, and 'all'
    for a weather slowdown without a warehouse) and per cell, for closures.
    Each disruption then looks up the totals of its scope or cells with an
    equi-join. No trip is ever paired with a disruption.
    """
    active = impacts.filter(F.col("is_active") & F.col("event_type").isin(*config.EFFECTIVE_TYPES))
    base = materialize(
        trips.groupBy("pickup_warehouse_id", "dropoff_cell_id").agg(F.count(F.lit(1)).alias("trips"), F.sum("items").alias("items"))
    )
    totals = [F.sum("trips").alias("trips"), F.sum("items").alias("items")]
    per_wh = base.groupBy(F.col("pickup_warehouse_id").cast("string").alias("_scope")).agg(*totals)
    everywhere = base.agg(*totals).select(F.lit("all").alias("_scope"), "trips", "items")
    scopes = per_wh.unionByName(everywhere)
    per_cell = base.groupBy(F.col("dropoff_cell_id").alias("_cell")).agg(*totals)

    keys = ["event_id", "event_type", "severity"]
    is_global = (F.col("event_type") == config.WEATHER_SLOWDOWN) & F.col("affected_warehouse_id").isNull()
    scope = F.when(is_global, F.lit("all")).otherwise(F.col("affected_warehouse_id").cast("string"))
    wh_rows = (
        active.filter(F.col("event_type") != config.ROUTE_CLOSED)
        .select(*keys, scope.alias("_scope"))
        .join(scopes, "_scope", "left")
        .select(*keys, "trips", "items")
    )
    closures = active.filter(F.col("event_type") == config.ROUTE_CLOSED).select(
        *keys, F.explode_outer(F.array_distinct("affected_cells")).alias("_cell")
    )
    cell_rows = closures.join(per_cell, "_cell", "left").select(*keys, "trips", "items")
    both = wh_rows.unionByName(cell_rows)
    return both.groupBy(*keys).agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("matched_trips"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("matched_items"),
    )


def disruption_delay(trips: DataFrame, sla_minutes: int = config.SLA_MINUTES) -> DataFrame:
    """Per pickup warehouse: how many trips are delayed, by how much, and SLA misses caused.

    delay_min = depot penalty + travel_min - base_travel_min, never negative;
    a lost SLA is a miss whose undisturbed time (prep + base travel) was
    within the service level.
    """
    delay = F.greatest(
        F.col("depot_prep_penalty_min") + F.col("travel_min") - F.col("base_travel_min"), F.lit(0)
    ).cast("bigint")
    undisturbed_ok = (F.col("prep_min") + F.col("base_travel_min")) <= sla_minutes
    met = (F.col("total_prep_min") + F.col("travel_min")) <= sla_minutes
    d = trips.select(F.col("pickup_warehouse_id").alias("warehouse_id"), delay.alias("_d"), undisturbed_ok.alias("_ok"), met.alias("_met"))
    return d.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_d") > 0).alias("delayed_trips"),
        F.sum("_d").cast("bigint").alias("delay_minutes"),
        F.count_if(~F.col("_met") & F.col("_ok")).alias("sla_lost"),
    )


def approx_delivery_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pickup warehouse: trips and approximate p50, p90, p99 of minutes to delivery.

    percentile_approx keeps a mergeable sketch per group, so a warehouse of
    any size is summarised in bounded memory; accuracy 10,000 bounds the rank
    error by n / 10,000.
    """
    minutes = (F.col("total_prep_min") + F.col("travel_min")).cast("int")
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    agg = trips.groupBy(F.col("pickup_warehouse_id").alias("warehouse_id")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q")
    )
    return agg.select(
        "warehouse_id",
        "trips",
        F.col("_q")[0].cast("int").alias("p50_min"),
        F.col("_q")[1].cast("int").alias("p90_min"),
        F.col("_q")[2].cast("int").alias("p99_min"),
    )


def approx_distinct_cells(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup warehouse and day: exact order count and approximate distinct drop-off cells.

    `orders` should be free of exact repeats. HyperLogLog++ sketches merge
    map-side, so the shuffle carries one small sketch per group and task.
    """
    return orders.groupBy(
        F.col("pickup_warehouse_id").alias("warehouse_id"), F.to_date("created_at").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("dropoff_cell_id", rsd).cast("bigint").alias("approx_cells"),
    )


def sla_by_demand_band(trips: DataFrame, sla_minutes: int = config.SLA_MINUTES) -> DataFrame:
    """Per pickup warehouse and day-part demand band: trips, trips within the SLA, rate."""
    dur = F.col("total_prep_min") + F.col("travel_min")
    per = trips.groupBy(
        F.col("pickup_warehouse_id").alias("warehouse_id"), band_weight(F.col("created_at")).alias("band_weight")
    ).agg(F.count(F.lit(1)).alias("trips"), F.count_if(dur <= sla_minutes).alias("met"))
    return per.withColumn("sla_rate", exact_ratio(F.col("met"), F.col("trips"), 4))


def vehicle_slot_balance(assigned: DataFrame, grid: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per pickup warehouse: how the round robin loads its slots and what it loses.

    numbered_orders: orders given a slot; trips: those whose vehicle and
    drop-off cell both exist; without_vehicle: orders whose slot names no
    vehicle; without_cell: orders with a vehicle but a NULL or unknown cell;
    min_slot_orders and max_slot_orders: the least and most orders any used
    slot received (the round robin keeps them within one of each other).
    """
    fleet = vehicles.select("vehicle_id").distinct().withColumn("_v", F.lit(True))
    cells = grid.select(F.col("cell_id").alias("dropoff_cell_id")).distinct().withColumn("_c", F.lit(True))
    a = assigned.join(fleet, "vehicle_id", "left").join(cells, "dropoff_cell_id", "left")
    has_v, has_c = F.col("_v").isNotNull(), F.col("_c").isNotNull()
    per_slot = a.groupBy("pickup_warehouse_id", "vehicle_index").agg(
        F.count(F.lit(1)).alias("numbered_orders"),
        F.count_if(has_v & has_c).alias("trips"),
        F.count_if(~has_v).alias("without_vehicle"),
        F.count_if(has_v & ~has_c).alias("without_cell"),
    )
    counts = ["numbered_orders", "trips", "without_vehicle", "without_cell"]
    return per_slot.groupBy(F.col("pickup_warehouse_id").alias("warehouse_id")).agg(
        *[F.sum(c).alias(c) for c in counts],
        F.min("numbered_orders").alias("min_slot_orders"),
        F.max("numbered_orders").alias("max_slot_orders"),
    )


def actual_on_time(orders: DataFrame) -> DataFrame:
    """Per pickup warehouse and creation day, delivery performance from the recorded times.

    delivered: orders with a delivered_at; on_time: delivered no later than
    promised_at; on_time_rate: on_time / delivered (4 places, NULL without
    deliveries); late_minutes_avg: mean whole minutes past the promise of the
    late ones (2 places); before_creation: deliveries recorded before the
    order was created, a data error. `orders` should be free of exact repeats.
    """
    late_min = F.timestamp_diff("MINUTE", F.col("promised_at"), F.col("delivered_at"))
    delivered = F.col("delivered_at").isNotNull()
    on_time = delivered & (F.col("delivered_at") <= F.col("promised_at"))
    late = delivered & (F.col("delivered_at") > F.col("promised_at"))
    per = orders.groupBy(
        F.col("pickup_warehouse_id").alias("warehouse_id"), F.to_date("created_at").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(late).alias("_late"),
        F.sum(F.when(late, late_min)).alias("_late_sum"),
        F.count_if(delivered & (F.col("delivered_at") < F.col("created_at"))).alias("before_creation"),
    )
    return per.select(
        "warehouse_id",
        "day",
        "orders",
        "delivered",
        "on_time",
        exact_ratio(F.col("on_time"), F.col("delivered"), 4).alias("on_time_rate"),
        exact_mean(F.col("_late_sum"), F.col("_late"), 2).alias("late_minutes_avg"),
        "before_creation",
    )


def status_mismatch(orders: DataFrame) -> DataFrame:
    """Per raw status as written: orders, and those whose status disagrees with delivered_at.

    A status reads as delivered when, trimmed and lower-cased, it is
    'delivered'; such an order without delivered_at disagrees, as does any
    other status with a delivered_at. `orders` should be free of exact repeats.
    """
    says_delivered = F.lower(F.trim(F.col("status"))) == F.lit("delivered")
    has_time = F.col("delivered_at").isNotNull()
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(says_delivered & ~has_time).alias("delivered_without_time"),
        F.count_if(~says_delivered & has_time).alias("time_without_delivered"),
    )


def cell_demand(orders: DataFrame, grid: DataFrame) -> DataFrame:
    """Per drop-off cell and hour of day: orders and items, with the cell's position.

    A demand map of the grid by time of day, for placing depots and sizing
    the fleets that serve each area. Counts are reduced per (cell, hour)
    before the grid is attached, so the join sees one row per pair and
    partial aggregation collapses a busy cell on the map side. Orders whose
    cell is missing or not in the grid keep their counts, with null
    coordinates. `orders` should be free of exact repeats.
    """
    counts = orders.groupBy("dropoff_cell_id", F.hour("created_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
    )
    cells = grid.select(F.col("cell_id").alias("dropoff_cell_id"), "x", "y")
    return counts.join(cells, "dropoff_cell_id", "left").select(
        "dropoff_cell_id", "x", "y", "hour_of_day", "orders", "items"
    )
