"""How many vehicles a warehouse needs on duty in each hour of the day.

A trip is cut at full hours, so that every hour of every date counts its own
vehicles. Within an hour, departures and returns are added up by instant
before they are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropgrid.functions import as_of_literal
from dropgrid.operators.fleet import MINUTE, placed_orders
from dropgrid.operators.staging import stage_warehouses
from dropgrid.operators.trips import prep_minutes, travel_baseline

HOUR = 60 * MINUTE
#: Orders whose departures and returns one task puts in order.
TASK_ORDERS = 100_000


def vehicles_out(orders: DataFrame, warehouses: DataFrame, grid: DataFrame) -> DataFrame:
    """(warehouse_id, hour, out): the most vehicles out at one instant of an hour; hours without any are left out.

    `hour` is its beginning in microseconds since 1970. A vehicle is out from
    the end of the preparation until it is back, that instant excluded.
    """
    trips = prep_minutes(travel_baseline(placed_orders(orders, warehouses, grid, "created_at"))).filter("base_travel_min > 0")
    created = F.timestamp_diff("MICROSECOND", as_of_literal("1970-01-01 00:00:00"), F.col("created_at"))
    trips = trips.select("warehouse_id", (created + F.col("prep_min") * MINUTE).alias("leaves"), F.col("base_travel_min").alias("way"))
    trips = trips.withColumn("back", F.col("leaves") + F.col("way") * (2 * MINUTE))
    hour_of = lambda instant: instant - F.pmod(instant, F.lit(HOUR))
    hours = F.sequence(hour_of(F.col("leaves")), hour_of(F.col("back") - 1), F.lit(HOUR))
    change = lambda at, n: F.struct(at.alias("at"), F.lit(n).alias("n"))
    both = F.array(change(F.greatest("leaves", "hour"), 1), change(F.col("back"), -1))
    changes = trips.withColumn("hour", F.explode(hours)).select("warehouse_id", "hour", F.inline(both))
    # More orders make more tasks, not larger ones.
    tasks = max(int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")), orders.count() // TASK_ORDERS)
    changes = changes.repartition(tasks, "warehouse_id", "hour")
    changes = changes.groupBy("warehouse_id", "hour", "at").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("warehouse_id", "hour").orderBy("at")
    return changes.withColumn("out", F.sum("n").over(so_far)).groupBy("warehouse_id", "hour").agg(F.max("out").alias("out"))


def plan_shifts(orders: DataFrame, warehouses: DataFrame, grid: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per warehouse and hour of the day: its vehicles, those needed so that no order waits, and the dates that are short.

    `needed` is the most vehicles out at one instant of that hour on any date;
    `short_dates` counts the dates on which more are out than the warehouse has.
    """
    fleet = vehicles.groupBy("warehouse_id").agg(F.count("*").alias("vehicles"))
    homes = stage_warehouses(warehouses).select("warehouse_id").join(fleet, "warehouse_id", "left").na.fill(0, ["vehicles"])
    hour = (F.pmod("hour", F.lit(24 * HOUR)) / HOUR).cast("int")
    peaks = vehicles_out(orders, warehouses, grid).withColumn("hour", hour).join(homes, "warehouse_id")
    peaks = peaks.groupBy("warehouse_id", "hour").agg(F.max("out").alias("needed"), F.count_if(F.col("out") > F.col("vehicles")).alias("short_dates"))
    every = homes.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    found = every.join(peaks, ["warehouse_id", "hour"], "left").na.fill(0, ["needed", "short_dates"])
    return found.select("warehouse_id", "hour", "vehicles", "needed", "short_dates")
