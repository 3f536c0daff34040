"""Warehouse and vehicle KPIs over the trip fact.

Means and rates are computed from integer sums and counts and rounded half
away from zero once, so they are exact whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid.functions import exact_mean, exact_ratio


def _in_progress():
    return F.col("status_asof") == F.lit("in_progress")


def fleet_capacity(vehicles: DataFrame) -> DataFrame:
    """Per vehicles.warehouse_id: vehicles and nominal_capacity = count * max(capacity)."""
    agg = vehicles.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.max("capacity").cast("bigint").alias("_max_cap")
    )
    return agg.select(
        "warehouse_id", "vehicles", (F.col("vehicles") * F.col("_max_cap")).cast("bigint").alias("nominal_capacity")
    )


def service_sums(sla_trips: DataFrame, keys) -> DataFrame:
    """Integer sums behind the service KPIs, per `keys`.

    n: trips, prep: sum of total_prep_min, travel: sum of travel_min, met:
    trips meeting the SLA, en_route: trips in progress, pending: items of
    trips in progress (NULL items add nothing).
    """
    return sla_trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_prep_min").alias("prep"),
        F.sum("travel_min").alias("travel"),
        F.count_if(F.col("sla_met")).alias("met"),
        F.count_if(_in_progress()).alias("en_route"),
        F.sum(F.when(_in_progress(), F.coalesce(F.col("items"), F.lit(0))).otherwise(F.lit(0))).cast("bigint").alias("pending"),
    )


def service_kpis_from_sums(sums: DataFrame, keys) -> DataFrame:
    """prep_min_avg, route_min_avg (2 places), sla_rate (4 places), pending_items."""
    return sums.select(
        *keys,
        exact_mean(F.col("prep"), F.col("n"), 2).alias("prep_min_avg"),
        exact_mean(F.col("travel"), F.col("n"), 2).alias("route_min_avg"),
        exact_ratio(F.col("met"), F.col("n"), 4).alias("sla_rate"),
        F.col("pending").cast("bigint").alias("pending_items"),
    )


def warehouse_service(sla_trips: DataFrame) -> DataFrame:
    """Per pickup warehouse with trips: mean prep and travel, SLA rate, pending items."""
    sums = service_sums(sla_trips, [F.col("pickup_warehouse_id").alias("warehouse_id")])
    return service_kpis_from_sums(sums, ["warehouse_id"])


def kpis_with_capacity(service: DataFrame, capacity: DataFrame, keys=("warehouse_id",)) -> DataFrame:
    """Joins service KPIs to fleet capacity; utilization = pending / capacity (NULL at 0)."""
    cap = capacity.select("warehouse_id", "nominal_capacity")
    joined = service.join(cap, "warehouse_id", "inner")
    return joined.select(
        *keys,
        "prep_min_avg",
        "route_min_avg",
        "sla_rate",
        "pending_items",
        "nominal_capacity",
        exact_ratio(F.col("pending_items"), F.col("nominal_capacity"), 4).alias("utilization"),
    )


def warehouse_kpis(sla_trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The flagship report: per warehouse with trips and vehicles."""
    return kpis_with_capacity(warehouse_service(sla_trips), fleet_capacity(vehicles))


def vehicle_kpis_from_sums(sums: DataFrame, keys) -> DataFrame:
    """avg_route_min, avg_prep_min (2 places) and share_en_route (4 places) from service_sums."""
    return sums.select(
        *keys,
        exact_mean(F.col("travel"), F.col("n"), 2).alias("avg_route_min"),
        exact_mean(F.col("prep"), F.col("n"), 2).alias("avg_prep_min"),
        exact_ratio(F.col("en_route"), F.col("n"), 4).alias("share_en_route"),
    )


def vehicle_kpis(sla_trips: DataFrame) -> DataFrame:
    """Per (vehicle, pickup warehouse) with trips: mean travel and prep, share en route."""
    keys = ["vehicle_id", F.col("pickup_warehouse_id").alias("warehouse_id")]
    sums = service_sums(sla_trips.withColumn("sla_met", F.lit(False)), keys)
    return vehicle_kpis_from_sums(sums, ["vehicle_id", "warehouse_id"])


def vehicle_load(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle of the fleet table: its trips, those in progress and their items against its capacity.

    The warehouse utilization divides pending items by the nominal fleet
    capacity, an average over vehicles; this shows which vehicles carry more
    than they hold. Trips are reduced per vehicle before the fleet is
    attached, and vehicles without trips keep a row of zeros. load_ratio is
    pending items over capacity (4 places, NULL at zero capacity) and
    over_capacity is true when pending items exceed capacity.
    """
    per_vehicle = trips.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_trips"),
        F.count_if(_in_progress()).alias("_pending_trips"),
        F.sum(F.when(_in_progress(), F.coalesce(F.col("items"), F.lit(0))).otherwise(F.lit(0))).cast("bigint").alias("_pending_items"),
    )
    zero = F.lit(0).cast("bigint")
    pending = F.coalesce(F.col("_pending_items"), zero)
    joined = vehicles.select("vehicle_id", "warehouse_id", "capacity").join(per_vehicle, "vehicle_id", "left")
    return joined.select(
        "vehicle_id",
        "warehouse_id",
        "capacity",
        F.coalesce(F.col("_trips"), zero).alias("trips"),
        F.coalesce(F.col("_pending_trips"), zero).alias("pending_trips"),
        pending.alias("pending_items"),
        exact_ratio(pending, F.col("capacity"), 4).alias("load_ratio"),
        (pending > F.col("capacity")).alias("over_capacity"),
    )
