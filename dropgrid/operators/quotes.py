"""Delivery times as quoted when each order was placed, against the recorded ones.

Every order has its own instant. Per warehouse or cell, the starts and ends of
disruptions cut time into pieces with one largest effect each; an order then
takes the effect of the one piece that holds its instant. Running counts of the
disruptions in force give the largest effect, so many that overlap cost no more than many
in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import exact_ratio
from dropgrid.operators.disruptions import with_impacts
from dropgrid.operators.trips import DISPATCH_COLUMNS, dispatched_trips, trip_timeline
from dropgrid.plans.instants import hour_key

MICROSECOND = "INTERVAL '0.000001' SECOND"


def effect_pieces(disruptions: DataFrame, keys: list[str], effect: str, values) -> DataFrame:
    """(keys, since, until, effect): when which largest effect holds; `until` is excluded, and times without effect are left out.

    `values` are the effects that a disruption can have. A disruption holds at both ends of its interval.
    """
    active = disruptions.filter((F.col("starts_at") <= F.col("ends_at")) & F.col(effect).isin(*values))
    after = F.expr(f"ends_at + {MICROSECOND}")
    changes = active.select(*keys, effect, F.explode(F.array(F.struct(F.col("starts_at").alias("since"), F.lit(1).alias("n")), F.struct(after.alias("since"), F.lit(-1).alias("n")))).alias("c"))
    counts = {value: f"n{i}" for i, value in enumerate(sorted(values, reverse=True))}
    per_value = [F.sum(F.when(F.col(effect) == value, F.col("c.n")).otherwise(0)).alias(name) for value, name in counts.items()]
    changes = changes.groupBy(*keys, F.col("c.since").alias("since")).agg(*per_value)
    by_time = Window.partitionBy(*keys).orderBy("since")
    largest = F.coalesce(*[F.when(F.sum(name).over(by_time) > 0, F.lit(value)) for value, name in counts.items()])
    changes = changes.select(*keys, "since", largest.alias(effect))
    # Disruptions that begin or end beside a larger one cut nothing.
    changes = changes.withColumn("_before", F.lag(effect).over(by_time)).filter(~F.col(effect).eqNullSafe(F.col("_before")))
    pieces = changes.select(*keys, "since", F.lead("since").over(by_time).alias("until"), effect)
    return pieces.filter(F.col(effect).isNotNull())


def spread_over_hours(pieces: DataFrame, times: DataFrame) -> DataFrame:
    """A row for each hour (`_hour`) that a piece touches, between the first and last hour of the created_at in `times`."""
    hours = times.agg(F.min(hour_key(F.col("created_at"))).alias("first"), F.max(hour_key(F.col("created_at"))).alias("last"))
    bound = lambda name: hours.select(name).scalar()
    pieces = pieces.withColumns({"_from": F.greatest(hour_key(F.col("since")), bound("first")), "_to": F.least(hour_key(F.col("until")), bound("last"))})
    return pieces.filter("_from <= _to").withColumn("_hour", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")


def effect_then(
    orders: DataFrame, pieces: DataFrame, keys: list[str], effect: str, none: Column, times: DataFrame | None = None
) -> DataFrame:
    """Adds the `effect` in force for the order's keys at its created_at, else `none`; one row per order.

    Orders meet the pieces of their own hour. Pieces are spread only over the
    hours that have orders at all. `times` is a table cheaper to read than
    `orders` whose created_at covers theirs.
    """
    pieces = spread_over_hours(pieces, times or orders)
    pieces = pieces.withColumnsRenamed({key: f"_{key}" for key in keys} | {effect: "_effect"})
    holds = (F.col("_hour") == hour_key(F.col("created_at"))) & (F.col("since") <= F.col("created_at")) & (F.col("created_at") < F.col("until"))
    for key in keys:
        holds &= F.col(key) == F.col(f"_{key}")
    found = orders.join(pieces, holds, "left")
    return found.withColumn(effect, F.coalesce("_effect", none)).drop("_effect", "_hour", "since", "until", *[f"_{key}" for key in keys])


def with_effects_when_ordered(orders: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Adds depot_prep_penalty_min, weather_mult and route_penalty_min as they were at each order's created_at."""
    impacts = with_impacts(disruptions)
    at_warehouse = impacts.withColumn("pickup_warehouse_id", F.col("affected_warehouse_id"))
    cells = impacts.withColumn("dropoff_cell_id", F.explode(F.array_distinct("affected_cells")))
    depots = at_warehouse.filter((F.col("event_type") == config.DEPOT_DOWN) & F.col("pickup_warehouse_id").isNotNull())
    weather = at_warehouse.filter(F.col("event_type") == config.WEATHER_SLOWDOWN)
    calm, multipliers = F.lit(config.WEATHER_NEUTRAL).cast(config.MULTIPLIER_TYPE), config.WEATHER_MULTIPLIER.values()
    out = effect_then(
        orders, effect_pieces(depots, ["pickup_warehouse_id"], "depot_prep_penalty_min", config.DEPOT_PENALTY_MIN.values()),
        ["pickup_warehouse_id"], "depot_prep_penalty_min", F.lit(0),
    )
    out = effect_then(
        out, effect_pieces(cells.filter(F.col("event_type") == config.ROUTE_CLOSED), ["dropoff_cell_id"], "route_penalty_min", config.ROUTE_PENALTY_MIN.values()),
        ["dropoff_cell_id"], "route_penalty_min", F.lit(0),
    )
    for name, part, keys in (
        ("_local", weather.filter("pickup_warehouse_id IS NOT NULL"), ["pickup_warehouse_id"]),
        ("_global", weather.filter("pickup_warehouse_id IS NULL"), []),
    ):
        pieces = effect_pieces(part, keys, "weather_multiplier", multipliers).withColumnRenamed("weather_multiplier", name)
        out = effect_then(out, pieces, keys, name, calm)
    return out.withColumn("weather_mult", F.greatest("_local", "_global").cast(config.MULTIPLIER_TYPE)).drop("_local", "_global")


def eta_backtest(warehouses: DataFrame, grid: DataFrame, vehicles: DataFrame, orders: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Per pickup warehouse and creation date: trips, recorded deliveries, those in time for the quote, and its mean errors in minutes.

    `disruptions` are distinct and in the canonical layout.
    """
    trips = dispatched_trips(orders, warehouses, grid, vehicles, columns=[*DISPATCH_COLUMNS, "delivered_at"])
    quoted = trip_timeline(with_effects_when_ordered(trips, disruptions))
    error = F.timestamp_diff("MICROSECOND", F.col("expected_delivery_at"), F.col("delivered_at"))
    minutes = F.col("recorded") * 60_000_000
    return (
        quoted.groupBy(F.col("pickup_warehouse_id").alias("warehouse_id"), F.to_date("created_at").alias("order_date"))
        .agg(
            F.count("*").alias("trips"), F.count("delivered_at").alias("recorded"), F.count_if(error <= 0).alias("kept"),
            F.sum(error.cast("decimal(20,0)")).alias("bias"), F.sum(F.abs(error).cast("decimal(20,0)")).alias("off"),
        )
        .select(
            "warehouse_id", "order_date", "trips", "recorded", "kept",
            exact_ratio(F.col("bias"), minutes, 2).alias("bias_min"), exact_ratio(F.col("off"), minutes, 2).alias("abs_error_min"),
        )
    )
