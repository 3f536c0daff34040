"""Per-minute demand forecast per warehouse.

The forecast for each of the next 60 minutes blends a recent rate (mean
orders per non-empty minute over the last 120 minutes) with a minute-of-day
profile (whether the warehouse has ever had an order at that minute of the
day), then accumulates it per warehouse.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import add_minutes, as_of_literal, minute_floor, minute_of_day
from dropgrid.operators.staging import distinct_orders


def _parse(as_of) -> datetime | None:
    try:
        return datetime.fromisoformat(str(as_of))
    except ValueError:
        return None


def horizon_minutes_of_day(as_of, horizon: int = config.FORECAST_HORIZON_MIN) -> list[int] | None:
    """Minutes of day the horizon after `as_of` covers, or None if `as_of` is not a literal."""
    t = _parse(as_of)
    if t is None:
        return None
    return sorted({((t + timedelta(minutes=k)).hour * 60 + (t + timedelta(minutes=k)).minute) for k in range(1, horizon + 1)})


def minute_spine(warehouses: DataFrame, as_of=config.DEFAULT_AS_OF, horizon: int = config.FORECAST_HORIZON_MIN) -> DataFrame:
    """Every warehouse at as_of + 1 .. as_of + horizon minutes, seconds kept."""
    t = as_of_literal(as_of)
    k = warehouses.select("warehouse_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    ts = add_minutes(t, F.col("_k"))
    return k.select(ts.alias("ts"), "warehouse_id", minute_of_day(ts).alias("minute_of_day"))


def orders_per_minute(orders: DataFrame) -> DataFrame:
    """Order count per pickup warehouse and calendar minute; empty minutes have no row.

    `orders` should be free of exact repeats.
    """
    return orders.groupBy(
        F.col("pickup_warehouse_id").alias("warehouse_id"), minute_floor(F.col("created_at")).alias("ts_min")
    ).agg(F.count(F.lit(1)).alias("orders_min"))


def lookback_orders(orders: DataFrame, as_of, lookback: int = config.FORECAST_LOOKBACK_MIN) -> DataFrame:
    """Raw orders that can fall in a minute bucket of [as_of - lookback, as_of).

    The bound on raw created_at has a minute of slack on both sides so it can
    be pushed to the Parquet scan; the exact bucket test comes later.
    """
    t = as_of_literal(as_of)
    lo = add_minutes(t, F.lit(-(lookback + 1)))
    hi = add_minutes(t, F.lit(1))
    return orders.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))


def window_buckets(orders: DataFrame, as_of, lookback: int = config.FORECAST_LOOKBACK_MIN) -> DataFrame:
    """Non-empty (warehouse, minute) buckets whose start m has as_of - lookback <= m < as_of."""
    t = as_of_literal(as_of)
    per_min = orders_per_minute(distinct_orders(lookback_orders(orders, as_of, lookback), ["pickup_warehouse_id", "created_at"]))
    return per_min.filter((F.col("ts_min") >= add_minutes(t, F.lit(-lookback))) & (F.col("ts_min") < t))


def recent_rate(orders: DataFrame, as_of=config.DEFAULT_AS_OF, lookback: int = config.FORECAST_LOOKBACK_MIN) -> DataFrame:
    """Mean orders per non-empty minute over the lookback, per warehouse with buckets.

    `orders` are raw orders; repeats are removed after the time filter.
    """
    buckets = window_buckets(orders, as_of, lookback)
    agg = buckets.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("orders_min").cast("bigint").alias("orders")
    )
    return agg.withColumn("recent_rate_per_min", F.col("orders") / F.col("buckets"))


def dense_recent_rate(orders: DataFrame, as_of=config.DEFAULT_AS_OF, lookback: int = config.FORECAST_LOOKBACK_MIN) -> DataFrame:
    """Orders in the lookback divided by its length in minutes, empty minutes included."""
    buckets = window_buckets(orders, as_of, lookback)
    agg = buckets.groupBy("warehouse_id").agg(F.sum("orders_min").cast("bigint").alias("orders"))
    return agg.withColumn("recent_rate_per_min", F.col("orders") / F.lit(float(lookback)))


def minute_profile(orders: DataFrame, minutes: list[int] | None = None) -> DataFrame:
    """1.0 for each (warehouse, minute of day) that has ever had an order.

    A presence flag does not change under exact repeats, so no row-level
    de-duplication is needed; the distinct over two narrow columns is
    combined map-side. `minutes` restricts the profile to the minutes of day
    a caller will look up.
    """
    mod = minute_of_day(F.col("created_at"))
    df = orders.select(F.col("pickup_warehouse_id").alias("warehouse_id"), mod.alias("minute_of_day"))
    if minutes is not None:
        df = df.filter(F.col("minute_of_day").isin(minutes))
    return df.distinct().withColumn("base_rate_per_min", F.lit(1.0))


def mean_minute_profile(orders: DataFrame, minutes: list[int] | None = None) -> DataFrame:
    """Mean orders per observed calendar day at each (warehouse, minute of day).

    The number of days counts the distinct dates of all orders.
    """
    distinct = distinct_orders(orders, ["pickup_warehouse_id", "created_at"])
    days = distinct.select(F.count_distinct(F.to_date("created_at"))).scalar()
    mod = minute_of_day(F.col("created_at"))
    df = distinct.select(F.col("pickup_warehouse_id").alias("warehouse_id"), mod.alias("minute_of_day"))
    if minutes is not None:
        df = df.filter(F.col("minute_of_day").isin(minutes))
    counts = df.groupBy("warehouse_id", "minute_of_day").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("warehouse_id", "minute_of_day", (F.col("_n") / days).cast("double").alias("base_rate_per_min"))


def blend_expr(recent: Column, profile: Column, alpha: float) -> Column:
    """alpha * recent + (1 - alpha) * profile, a missing term counting as 0."""
    beta = round(1.0 - alpha, 12)
    return F.lit(float(alpha)) * F.coalesce(recent, F.lit(0.0)) + F.lit(beta) * F.coalesce(profile, F.lit(0.0))


def blend_forecast(spine: DataFrame, recent: DataFrame, profile: DataFrame, alpha: float = config.FORECAST_ALPHA) -> DataFrame:
    """forecast_orders_per_min = alpha * recent + (1 - alpha) * profile; missing terms are 0."""
    r = recent.select("warehouse_id", "recent_rate_per_min")
    p = profile.select("warehouse_id", "minute_of_day", "base_rate_per_min")
    joined = spine.join(r, "warehouse_id", "left").join(p, ["warehouse_id", "minute_of_day"], "left")
    f = blend_expr(F.col("recent_rate_per_min"), F.col("base_rate_per_min"), alpha)
    return joined.select("ts", "warehouse_id", f.cast("double").alias("forecast_orders_per_min"))


def with_running_total(forecast: DataFrame, keys=("warehouse_id",)) -> DataFrame:
    """cum_forecast: running sum over ts within `keys`, current row included."""
    w = Window.partitionBy(*keys).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return forecast.withColumn("cum_forecast", F.sum("forecast_orders_per_min").over(w))


def demand_forecast(
    warehouses: DataFrame,
    orders: DataFrame,
    as_of=config.DEFAULT_AS_OF,
    alpha: float = config.FORECAST_ALPHA,
    dense: bool = False,
    profile: str = "presence",
) -> DataFrame:
    """The 60-minute forecast per warehouse with running totals.

    dense=True divides the recent orders by the whole lookback instead of the
    non-empty minutes; profile='mean' uses mean orders per observed day
    instead of a presence flag.
    """
    spine = minute_spine(warehouses, as_of)
    recent = dense_recent_rate(orders, as_of) if dense else recent_rate(orders, as_of)
    minutes = horizon_minutes_of_day(as_of)
    prof = mean_minute_profile(orders, minutes) if profile == "mean" else minute_profile(orders, minutes)
    return with_running_total(blend_forecast(spine, recent, prof, alpha)).select(
        "ts", "warehouse_id", "forecast_orders_per_min", "cum_forecast"
    )
