"""Which warehouse would have delivered an order soonest.

A warehouse can only win if its undisturbed way is no longer than the nearest
warehouse's way at its worst. This leaves a few warehouses near each cell.
An order stays one row: it meets the list of these warehouses and, for its
hour, the lists of what was in force at each warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.operators.disruptions import with_impacts
from dropgrid.operators.fleet import placed_orders
from dropgrid.operators.quotes import effect_pieces, spread_over_hours
from dropgrid.operators.staging import stage_grid, stage_warehouses
from dropgrid.plans.instants import hour_key


def all_places(warehouses: DataFrame) -> DataFrame:
    """One row with all warehouses by id (`places`)."""
    return stage_warehouses(warehouses).agg(F.array_sort(F.array_agg(F.struct("warehouse_id", "lon", "lat"))).alias("places"))


def sites_in_reach(grid: DataFrame, warehouses: DataFrame) -> DataFrame:
    """(dropoff_cell_id, sites): the warehouses that can be best for a cell.

    Each has base_min, its undisturbed way, and `at`, its position among all places.
    """
    km = lambda place: F.abs(place["lon"] - F.col("x")) + F.abs(place["lat"] - F.col("y"))
    site = lambda place, at: F.struct(
        (km(place) * config.MIN_PER_KM).cast("long").alias("base_min"), place["warehouse_id"].alias("site_id"), at.alias("at")
    )
    cells = stage_grid(grid).join(F.broadcast(all_places(warehouses)), how="cross")
    cells = cells.select(F.col("cell_id").alias("dropoff_cell_id"), F.transform("places", site).alias("sites"))
    worst = F.ceil(F.array_min("sites")["base_min"] * F.lit(max(config.WEATHER_MULTIPLIER.values()))) + max(config.DEPOT_PENALTY_MIN.values())
    # Exploded, so that it is computed once a cell and not for every site in the filter.
    near = cells.select("*", F.explode(F.array(worst)).alias("worst"))
    return near.select("dropoff_cell_id", F.filter("sites", lambda s: s["base_min"] <= F.col("worst")).alias("sites"))


def in_force(pieces: Column, none: Column) -> Column:
    """The effect of the piece that holds created_at, else `none`."""
    holds = lambda p: (p["since"] <= F.col("created_at")) & (F.col("created_at") < p["until"])
    return F.coalesce(F.get(F.filter(pieces, holds), F.lit(0))["effect"], none)


def reroute_orders(orders: DataFrame, warehouses: DataFrame, grid: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Per pickup warehouse and best warehouse of its orders: their number and the minutes that the best one would have saved.

    An order's way takes the disruptions in force at its created_at. Ties go to
    its own warehouse, then to the smaller id. `disruptions` are distinct and in the canonical layout.
    """
    impacts = with_impacts(disruptions).withColumn("site_id", F.col("affected_warehouse_id"))
    at_site = F.col("site_id").isNotNull()
    weather = impacts.filter(F.col("event_type") == config.WEATHER_SLOWDOWN)
    outages = impacts.filter(at_site & (F.col("event_type") == config.DEPOT_DOWN))
    calm, multipliers = F.lit(config.WEATHER_NEUTRAL).cast(config.MULTIPLIER_TYPE), config.WEATHER_MULTIPLIER.values()
    places = all_places(warehouses)

    def by_hour(events: DataFrame, keys: list[str], effect: str, values) -> DataFrame:
        pieces = spread_over_hours(effect_pieces(events, keys, effect, values), orders)
        return pieces.groupBy("_hour", *keys).agg(F.collect_list(F.struct("since", "until", F.col(effect).alias("effect"))).alias("pieces"))

    def by_place(events: DataFrame, name: str, effect: str, values) -> DataFrame:
        """For each hour, the pieces of every place, in the order of `places`."""
        hours = by_hour(events, ["site_id"], effect, values).groupBy("_hour").agg(F.map_from_entries(F.collect_list(F.struct("site_id", "pieces"))).alias("known"))
        held = F.transform("places", lambda place: F.try_element_at("known", place["warehouse_id"]))
        return hours.join(F.broadcast(places), how="cross").select("_hour", held.alias(name))

    rows = placed_orders(orders, warehouses, grid, "created_at").withColumn("_hour", hour_key(F.col("created_at")))
    positions = places.select(F.posexplode("places").alias("at", "place")).select("at", F.col("place.warehouse_id").alias("warehouse_id"))
    rows = rows.join(F.broadcast(positions), "warehouse_id").join(F.broadcast(sites_in_reach(grid, warehouses)), "dropoff_cell_id")
    for state in (
        by_hour(weather.filter(~at_site), [], "weather_multiplier", multipliers).withColumnRenamed("pieces", "everywhere"),
        by_place(weather.filter(at_site), "here", "weather_multiplier", multipliers),
        by_place(outages, "outage", "depot_prep_penalty_min", config.DEPOT_PENALTY_MIN.values()),
    ):
        rows = rows.join(F.broadcast(state), "_hour", "left")
    base = ((F.abs(F.col("x") - F.col("wh_lon")) + F.abs(F.col("y") - F.col("wh_lat"))) * config.MIN_PER_KM).cast("long")
    rows = rows.select("*", base.alias("base_min"), F.explode(F.array(in_force(F.col("everywhere"), calm))).alias("slow"))

    def way(base_min: Column, at: Column) -> Column:
        slowest = F.greatest(F.col("slow"), in_force(F.get("here", at), calm))
        return (in_force(F.get("outage", at), F.lit(0)) + F.ceil(base_min * slowest)).cast("long")

    choice = lambda s: F.struct(way(s["base_min"], s["at"]).alias("way"), (s["site_id"] != F.col("warehouse_id")).alias("elsewhere"), s["site_id"].alias("site_id"))
    own = F.struct(way(F.col("base_min"), F.col("at")).alias("way"), F.lit(False).alias("elsewhere"), F.col("warehouse_id").alias("site_id"))
    rows = rows.select("warehouse_id", F.explode(F.array(F.struct(own.alias("own"), F.array_min(F.transform("sites", choice)).alias("near")))).alias("c"))
    best = F.least("c.own", "c.near")
    return rows.groupBy("warehouse_id", best["site_id"].alias("best_warehouse_id")).agg(
        F.count("*").alias("orders"), F.sum(F.col("c.own.way") - best["way"]).alias("saved_min")
    )
