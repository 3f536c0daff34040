"""A learned per-minute demand forecast.

Training examples mirror how a forecast is used: for every hourly clock tick
t whose next hour is already history, and every warehouse and minute k = 1..60
ahead, the features known at t are paired with the orders that actually
arrived in minute t + k. The features are the warehouse's orders per minute
over the last 120 minutes, its mean orders per minute over the history, and
the hour of day and weekday of t + k. A Poisson generalized linear model is
fitted on them with Spark ML, which trains over the distributed rows.

A per-minute-of-day profile is computed too but kept out of the model: over
the training ticks it would include the very minutes it is asked to predict,
and the model would learn to trust it far more than it deserves.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import add_minutes, as_of_literal, minute_of_day
from dropgrid.operators.staging import distinct_orders
from dropgrid.plans.forecast_history import arrivals_at, recent_rates_at, spine_at
from dropgrid.session import materialize

NUMERIC = ["log_recent", "log_base"]


def day_profile(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean orders per observed day at each (warehouse, minute of day), and per
    warehouse the mean orders per minute over the observed days."""
    o = distinct_orders(orders, ["pickup_warehouse_id", "created_at"])
    days = o.select(F.count_distinct(F.to_date("created_at"))).scalar()
    counts = o.groupBy(
        F.col("pickup_warehouse_id").alias("warehouse_id"), minute_of_day(F.col("created_at")).alias("minute_of_day")
    ).agg(F.count(F.lit(1)).alias("_n"))
    profile = counts.select("warehouse_id", "minute_of_day", (F.col("_n") / days).alias("profile"))
    base = counts.groupBy("warehouse_id").agg((F.sum("_n") / (days * 1440)).alias("base"))
    return profile, base


def feature_rows(warehouses: DataFrame, orders: DataFrame, history: DataFrame, instants: DataFrame) -> DataFrame:
    """Features (and the label `orders`, 0 when none arrived) per (instant, warehouse, k).

    `orders` gives the labels; `history` the profile, so callers pass only
    orders before the instants being scored.
    """
    spine = spine_at(warehouses, instants)
    lookback = float(config.FORECAST_LOOKBACK_MIN)
    recent = recent_rates_at(orders, instants).select("tick_id", "warehouse_id", (F.col("orders") / lookback).alias("recent"))
    prof, base = day_profile(history)
    actual = arrivals_at(orders, instants)
    rows = (
        spine.join(recent, ["tick_id", "warehouse_id"], "left")
        .join(prof, ["warehouse_id", "minute_of_day"], "left")
        .join(base, ["warehouse_id"], "left")
        .join(actual, ["tick_id", "warehouse_id", "k"], "left")
    )
    angle = F.col("minute_of_day") * (2 * math.pi / 1440.0)
    return rows.select(
        "tick_id",
        "as_of",
        "warehouse_id",
        "ts",
        F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
        F.coalesce("recent", F.lit(0.0)).alias("recent"),
        F.log1p(F.coalesce("recent", F.lit(0.0))).alias("log_recent"),
        F.coalesce("profile", F.lit(0.0)).alias("profile"),
        F.log1p(F.coalesce("profile", F.lit(0.0))).alias("log_profile"),
        F.coalesce("base", F.lit(0.0)).alias("base"),
        F.log(F.coalesce("base", F.lit(0.0)) + F.lit(1e-6)).alias("log_base"),
        F.col("k").cast("double").alias("k"),
        F.sin(angle).alias("tod_sin"),
        F.cos(angle).alias("tod_cos"),
        F.hour("ts").cast("double").alias("hour"),
        (F.dayofweek("ts") - 1).cast("double").alias("weekday"),
    )


def demand_model() -> Pipeline:
    """One-hot hour and weekday, assembled features, Poisson GLM with a log link."""
    encode = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], dropLast=True)
    assemble = VectorAssembler(inputCols=[*NUMERIC, "hour_vec", "weekday_vec"], outputCol="features")
    glm = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="orders", weightCol="minutes", featuresCol="features", maxIter=25, regParam=1e-4
    )
    return Pipeline(stages=[encode, assemble, glm])


def training_ticks(ticks: DataFrame, before) -> DataFrame:
    """Hourly ticks whose whole forecast hour ends before `before`."""
    horizon = config.FORECAST_HORIZON_MIN + 1
    limit = as_of_literal(before)
    return ticks.filter((F.col("label") == "hourly") & (add_minutes(F.col("as_of"), F.lit(horizon)) <= limit))


def fit(warehouses: DataFrame, orders: DataFrame, ticks: DataFrame, before) -> PipelineModel:
    """Fits the model on hourly ticks before `before`, from orders created before it.

    Minutes with the same features are one example: their mean, weighted by
    their number, fits the same model. The examples are stored, as the solver reads them many times.
    """
    past = orders.filter(F.col("created_at") < as_of_literal(before))
    train = feature_rows(warehouses, past, past, training_ticks(ticks, before))
    alike = train.groupBy(*NUMERIC, "hour", "weekday").agg(F.avg("orders").alias("orders"), F.count("*").cast("double").alias("minutes"))
    return demand_model().fit(materialize(alike))


def forecast(model: PipelineModel, warehouses: DataFrame, orders: DataFrame, instants: DataFrame) -> DataFrame:
    """Predicted orders per minute for the hour after each instant, with running totals.

    Only orders before each instant feed its features.
    """
    first = instants.select(F.min("as_of")).scalar()
    past = orders.filter(F.col("created_at") < first)
    rows = feature_rows(warehouses, orders, past, instants)
    pred = model.transform(rows).select("tick_id", "as_of", "ts", "warehouse_id", "orders", F.col("prediction").alias("forecast_orders_per_min"))
    w = Window.partitionBy("tick_id", "warehouse_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pred.withColumn("cum_forecast", F.sum("forecast_orders_per_min").over(w))
