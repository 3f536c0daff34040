"""The demand forecast at many instants, its backtest and its blend weight.

Each minute bucket of orders feeds the recent rate of the instants whose
look-back window contains it, and each order counts as an arrival for the
instants whose horizon contains it; both pairings are hour-keyed range
joins, so no instant is ever paired with all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import add_minutes, minute_of_day
from dropgrid.operators.forecast import blend_expr, minute_profile, orders_per_minute
from dropgrid.operators.staging import distinct_orders
from dropgrid.plans.history import instant_grid
from dropgrid.plans.instants import join_instants_in_range


def spine_at(warehouses: DataFrame, instants: DataFrame, horizon: int = config.FORECAST_HORIZON_MIN) -> DataFrame:
    """Every (instant, warehouse) at as_of + k minutes, k = 1..horizon.

    Columns: tick_id, as_of, warehouse_id, k, ts, minute_of_day.
    """
    grid = instant_grid(warehouses.select("warehouse_id"), instants)
    k = grid.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ts = add_minutes(F.col("as_of"), F.col("k"))
    return k.select("tick_id", "as_of", "warehouse_id", "k", ts.alias("ts"), minute_of_day(ts).alias("minute_of_day"))


def recent_rates_at(orders: DataFrame, instants: DataFrame, lookback: int = config.FORECAST_LOOKBACK_MIN) -> DataFrame:
    """Per instant and warehouse: non-empty look-back buckets, their orders and the mean.

    A bucket starting at m belongs to instant t when t - lookback <= m < t,
    that is m < t <= m + lookback. `orders` are raw orders.
    """
    buckets = orders_per_minute(distinct_orders(orders, ["pickup_warehouse_id", "created_at"]))
    hi = add_minutes(F.col("ts_min"), F.lit(lookback))
    paired = join_instants_in_range(buckets, F.col("ts_min"), hi, instants.select("tick_id", "as_of"), lo_inclusive=False)
    agg = paired.groupBy("tick_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("orders_min").cast("bigint").alias("orders")
    )
    return agg.withColumn("recent_rate_per_min", F.col("orders") / F.col("buckets"))


def forecast_at(
    warehouses: DataFrame,
    orders: DataFrame,
    instants: DataFrame,
    alpha: float = config.FORECAST_ALPHA,
) -> DataFrame:
    """The demand forecast at every instant: tick_id, as_of, k, ts, warehouse_id, forecast, running total."""
    spine = spine_at(warehouses, instants)
    recent = recent_rates_at(orders, instants).select("tick_id", "warehouse_id", "recent_rate_per_min")
    prof = minute_profile(orders).select("warehouse_id", "minute_of_day", "base_rate_per_min")
    joined = spine.join(recent, ["tick_id", "warehouse_id"], "left").join(prof, ["warehouse_id", "minute_of_day"], "left")
    f = blend_expr(F.col("recent_rate_per_min"), F.col("base_rate_per_min"), alpha).cast("double")
    out = joined.select("tick_id", "as_of", "k", "ts", "warehouse_id", f.alias("forecast_orders_per_min"))
    w = Window.partitionBy("tick_id", "warehouse_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("cum_forecast", F.sum("forecast_orders_per_min").over(w))


def arrivals_at(orders: DataFrame, instants: DataFrame, horizon: int = config.FORECAST_HORIZON_MIN) -> DataFrame:
    """Orders arriving in each forecast minute: tick_id, warehouse_id, k, orders.

    An order created at c falls in minute k of instant t when
    t + k minutes <= c < t + (k + 1) minutes, k = 1..horizon.
    """
    o = distinct_orders(orders, ["pickup_warehouse_id", "created_at"]).select(
        F.col("pickup_warehouse_id").alias("warehouse_id"), "created_at"
    )
    lo = add_minutes(F.col("created_at"), F.lit(-(horizon + 1)))
    hi = add_minutes(F.col("created_at"), F.lit(-1))
    paired = join_instants_in_range(o, lo, hi, instants.select("tick_id", "as_of"), lo_inclusive=False)
    k = F.timestamp_diff("MINUTE", F.col("as_of"), F.col("created_at"))
    return paired.groupBy("tick_id", "warehouse_id", k.alias("k")).agg(F.count(F.lit(1)).alias("orders"))


def forecast_backtest(warehouses: DataFrame, orders: DataFrame, instants: DataFrame) -> DataFrame:
    """Per instant and warehouse: forecast total of the next hour, actual orders, absolute error."""
    horizon = config.FORECAST_HORIZON_MIN
    fc = forecast_at(warehouses, orders, instants).filter(F.col("k") == horizon)
    actual = arrivals_at(orders, instants).groupBy("tick_id", "warehouse_id").agg(F.sum("orders").alias("_a"))
    out = fc.join(actual, ["tick_id", "warehouse_id"], "left")
    a = F.coalesce(F.col("_a"), F.lit(0)).cast("bigint")
    return out.select(
        "tick_id",
        "as_of",
        "warehouse_id",
        F.col("cum_forecast").alias("forecast_60"),
        a.alias("actual_60"),
        F.abs(F.col("cum_forecast") - a).alias("abs_error"),
    )


def fit_alpha(warehouses: DataFrame, orders: DataFrame, instants: DataFrame, steps: int = 10) -> DataFrame:
    """Per warehouse, the blend weight in {0, 1/steps, ..., 1} with the least squared error.

    The squared error of every candidate weight is summed in one
    aggregation over (instant, warehouse, minute) rows; ties go to the
    smaller weight.
    """
    spine = spine_at(warehouses, instants)
    recent = recent_rates_at(orders, instants).select("tick_id", "warehouse_id", "recent_rate_per_min")
    prof = minute_profile(orders).select("warehouse_id", "minute_of_day", "base_rate_per_min")
    actual = arrivals_at(orders, instants)
    rows = (
        spine.join(recent, ["tick_id", "warehouse_id"], "left")
        .join(prof, ["warehouse_id", "minute_of_day"], "left")
        .join(actual, ["tick_id", "warehouse_id", "k"], "left")
    )
    alphas = [round(i / steps, 12) for i in range(steps + 1)]
    a = F.coalesce(F.col("orders"), F.lit(0)).cast("double")
    sse = [
        F.sum(F.pow(blend_expr(F.col("recent_rate_per_min"), F.col("base_rate_per_min"), al) - a, 2)).alias(f"_s{i}")
        for i, al in enumerate(alphas)
    ]
    per_wh = rows.groupBy("warehouse_id").agg(*sse)
    cands = F.array(*[F.struct(F.col(f"_s{i}").alias("sse"), F.lit(al).alias("alpha")) for i, al in enumerate(alphas)])
    best = per_wh.select("warehouse_id", F.array_min(cands).alias("_b"))
    return best.select("warehouse_id", F.col("_b.alpha").alias("alpha"), F.col("_b.sse").alias("sse"))
