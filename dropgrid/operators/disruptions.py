"""Disruptions: which are in force at an instant and what they do to orders.

Three disruption types have an effect. A depot outage adds preparation
minutes at its warehouse, a weather slowdown multiplies travel time at its
warehouse or, with no warehouse, everywhere, and a route closure adds travel
minutes to orders whose drop-off cell it lists. Overlapping disruptions of
one type take the maximum, never the sum.

The effects are reduced before they meet the orders: one row per warehouse
for depot outages and local weather, one row per cell for closures and one
global weather value. Each order then needs only equi-joins against small
tables, never a pass over every disruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import (
    as_of_literal,
    depot_penalty_expr,
    route_penalty_expr,
    weather_multiplier_expr,
)
from dropgrid.operators.staging import DISRUPTION_COLUMNS


def _neutral() -> Column:
    return F.lit(config.WEATHER_NEUTRAL).cast(config.MULTIPLIER_TYPE)


def is_active_expr(as_of: Column) -> Column:
    """Both ends inclusive; an interval that ends before it starts is never active."""
    return (F.col("starts_at") <= as_of) & (as_of <= F.col("ends_at"))


def flag_active(disruptions: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The seven canonical columns plus is_active at `as_of`; no row is dropped."""
    t = as_of_literal(as_of)
    return disruptions.select(*DISRUPTION_COLUMNS, is_active_expr(t).alias("is_active"))


def with_impacts(disruptions: DataFrame) -> DataFrame:
    """Adds the three impact columns of each disruption, active or not."""
    et, sev = F.col("event_type"), F.col("severity")
    return disruptions.withColumns(
        {
            "weather_multiplier": weather_multiplier_expr(et, sev),
            "route_penalty_min": route_penalty_expr(et, sev),
            "depot_prep_penalty_min": depot_penalty_expr(et, sev),
        }
    )


def disruption_impacts(disruptions: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Every disruption with as_of, is_active and its three impact values."""
    t = as_of_literal(as_of)
    flagged = disruptions.select(*DISRUPTION_COLUMNS, t.alias("as_of"), is_active_expr(t).alias("is_active"))
    return with_impacts(flagged)


@dataclass
class Effects:
    """Active disruption effects reduced per instant key.

    `keys` names the columns that identify an instant (empty for a single
    instant). depot: keys + pickup_warehouse_id -> depot_prep_penalty_min.
    weather_local: keys + pickup_warehouse_id -> local_weather.
    weather_global: keys -> global_weather (one row per instant).
    route: keys + dropoff_cell_id -> route_penalty_min.
    """

    keys: tuple
    depot: DataFrame
    weather_local: DataFrame
    weather_global: DataFrame
    route: DataFrame


def reduce_effects(active: DataFrame, keys: Sequence[str] = ()) -> Effects:
    """Reduces active disruptions (with impact columns) to per-key effect tables.

    Matching is exact: only the event types spelled exactly as the rules
    name them count. NULL warehouses match no depot outage and mean "all"
    for weather; NULL cell lists and NULL cells match no order.
    """
    keys = tuple(keys)
    et = F.col("event_type")
    wh = F.col("affected_warehouse_id")
    depot = (
        active.filter((et == config.DEPOT_DOWN) & wh.isNotNull() & F.col("depot_prep_penalty_min").isNotNull())
        .groupBy(*keys, wh.alias("pickup_warehouse_id"))
        .agg(F.max("depot_prep_penalty_min").alias("depot_prep_penalty_min"))
    )
    weather = active.filter(et == config.WEATHER_SLOWDOWN)
    weather_local = (
        weather.filter(wh.isNotNull())
        .groupBy(*keys, wh.alias("pickup_warehouse_id"))
        .agg(F.max("weather_multiplier").alias("local_weather"))
    )
    weather_global = weather.filter(wh.isNull()).groupBy(*keys).agg(F.max("weather_multiplier").alias("global_weather"))
    route = (
        active.filter((et == config.ROUTE_CLOSED) & F.col("affected_cells").isNotNull())
        .select(*keys, F.explode(F.array_distinct("affected_cells")).alias("dropoff_cell_id"), "route_penalty_min")
        .filter(F.col("dropoff_cell_id").isNotNull())
        .groupBy(*keys, "dropoff_cell_id")
        .agg(F.max("route_penalty_min").alias("route_penalty_min"))
    )
    return Effects(keys, depot, weather_local, weather_global, route)


def effects_at(disruptions: DataFrame, as_of=config.DEFAULT_AS_OF) -> Effects:
    """Effect tables of the disruptions active at one instant."""
    impacts = disruption_impacts(disruptions, as_of)
    return reduce_effects(impacts.filter("is_active"))


def attach_depot(orders: DataFrame, effects: Effects) -> DataFrame:
    """Adds depot_prep_penalty_min by the pickup warehouse (0 when no outage)."""
    joined = orders.join(effects.depot, [*effects.keys, "pickup_warehouse_id"], "left")
    return joined.withColumn("depot_prep_penalty_min", F.coalesce("depot_prep_penalty_min", F.lit(0)))


def attach_route(orders: DataFrame, effects: Effects) -> DataFrame:
    """Adds route_penalty_min by the drop-off cell (0 when no closure lists it)."""
    joined = orders.join(effects.route, [*effects.keys, "dropoff_cell_id"], "left")
    return joined.withColumn("route_penalty_min", F.coalesce("route_penalty_min", F.lit(0)))


def attach_weather(orders: DataFrame, effects: Effects) -> DataFrame:
    """weather_mult: the largest of 1.00, the local and the global multiplier."""
    joined = orders.join(effects.weather_local, [*effects.keys, "pickup_warehouse_id"], "left")
    if effects.keys:
        joined = joined.join(effects.weather_global, list(effects.keys), "left")
        glob = F.col("global_weather")
    else:
        # One instant: the global value is an uncorrelated scalar subquery.
        glob = effects.weather_global.select(F.max("global_weather")).scalar()
    one = _neutral()
    mult = F.greatest(one, F.coalesce(F.col("local_weather"), one), F.coalesce(glob, one))
    out = joined.withColumn("weather_mult", mult.cast(config.MULTIPLIER_TYPE)).drop("local_weather")
    return out.drop("global_weather") if effects.keys else out


def attach_effects(orders: DataFrame, effects: Effects) -> DataFrame:
    """Adds depot_prep_penalty_min, weather_mult and route_penalty_min; one row per input row."""
    return attach_route(attach_weather(attach_depot(orders, effects), effects), effects)


def depot_penalty(orders: DataFrame, disruptions: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """order_id, pickup_warehouse_id and the largest active depot penalty there (else 0)."""
    effects = effects_at(disruptions, as_of)
    base = orders.select("order_id", "pickup_warehouse_id")
    return attach_depot(base, effects).select("order_id", "pickup_warehouse_id", "depot_prep_penalty_min")


def weather_factor(orders: DataFrame, disruptions: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """order_id, pickup_warehouse_id and the travel multiplier, never below 1.00."""
    effects = effects_at(disruptions, as_of)
    base = orders.select("order_id", "pickup_warehouse_id")
    return attach_weather(base, effects).select("order_id", "pickup_warehouse_id", "weather_mult")


def route_penalty(orders: DataFrame, disruptions: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """order_id, dropoff_cell_id and the largest active closure penalty on that cell (else 0)."""
    effects = effects_at(disruptions, as_of)
    base = orders.select("order_id", "dropoff_cell_id")
    return attach_route(base, effects).select("order_id", "dropoff_cell_id", "route_penalty_min")


def apply_disruptions(orders: DataFrame, disruptions: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """All three effects per order at `as_of`; exactly one row per input order."""
    effects = effects_at(disruptions, as_of)
    base = orders.select("order_id", "pickup_warehouse_id", "dropoff_cell_id")
    out = attach_effects(base, effects)
    return out.select(
        "order_id",
        as_of_literal(as_of).alias("as_of"),
        "depot_prep_penalty_min",
        "weather_mult",
        "route_penalty_min",
    )
