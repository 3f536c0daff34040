"""The warehouse KPI report, kept current while orders stream in.

A late order renumbers every later order of its warehouse, which can move
them to a vehicle that does not exist and so drop them, or the reverse. The
report can therefore not be kept by adding each batch's orders to running
sums. But orders arrive at most 72 hours late: an order created more than
that before the newest order seen can no longer have a late order inserted
before it, so its number, and everything the KPIs take from it, is final.

Each micro-batch therefore:

* stores the arrived rows, partitioned by creation day;
* re-numbers only the open window, the orders created at or after the
  previous frontier, starting each warehouse after the orders already frozen;
* computes the window's trips and their sums per (warehouse, minute);
* freezes the minutes that fell behind the new frontier (newest order seen
  minus the lateness bound) into per-warehouse sums;
* publishes KPIs from frozen plus open sums.

The work per batch grows with the orders of the lateness window, not with the
history, and the result equals a batch run over everything that arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropgrid import config
from dropgrid.functions import minute_floor
from dropgrid.operators import kpis as K
from dropgrid.operators import trips as TR
from dropgrid.operators.disruptions import effects_at
from dropgrid.operators.staging import (
    ORDER_COLUMNS,
    distinct_disruptions,
    distinct_orders,
    stage_disruptions,
    stage_grid,
    stage_vehicles,
    stage_warehouses,
)
from dropgrid.sources.tables import DELIVERY_ORDERS
from dropgrid.streaming.common import read_log, read_stream, run_available

# How late an order may arrive after the newest order seen, with an hour of slack.
LATENESS = dt.timedelta(hours=73)

SUMS = ["numbered", "n", "prep", "travel", "met", "pending"]

FROZEN_SCHEMA = T.StructType(
    [T.StructField("warehouse_id", T.LongType())] + [T.StructField(c, T.LongType()) for c in SUMS]
)
CLOCK_SCHEMA = T.StructType(
    [T.StructField("frontier", T.TimestampNTZType()), T.StructField("newest", T.TimestampNTZType())]
)
KPI_SCHEMA = T.StructType(
    [
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("prep_min_avg", T.DecimalType(18, 2)),
        T.StructField("route_min_avg", T.DecimalType(18, 2)),
        T.StructField("sla_rate", T.DecimalType(18, 4)),
        T.StructField("pending_items", T.LongType()),
        T.StructField("nominal_capacity", T.LongType()),
        T.StructField("utilization", T.DecimalType(18, 4)),
    ]
)


def _previous(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The snapshot written by the latest batch before `batch_id` (empty at the start)."""
    log = read_log(spark, path, schema).filter(F.col("batch_id") < batch_id)
    last = log.select(F.max("batch_id")).scalar()
    return log.filter(F.col("batch_id") == last).drop("batch_id")


def _window_sums(window: DataFrame, frozen: DataFrame, dims, as_of) -> DataFrame:
    """Sums per (warehouse, minute) of the window's orders, numbered after the frozen ones."""
    warehouses, grid, vehicles, disruptions, legacy = dims
    seq = TR.sequence_orders(distinct_orders(window, TR.DISPATCH_COLUMNS), stage_warehouses(warehouses))
    offsets = frozen.select(F.col("warehouse_id").alias("pickup_warehouse_id"), F.col("numbered").alias("_off"))
    seq = seq.join(offsets, "pickup_warehouse_id", "left")
    seq = seq.withColumn("seq_in_wh", F.col("seq_in_wh") + F.coalesce("_off", F.lit(0))).drop("_off")
    bucket = minute_floor(F.col("created_at")).alias("bucket")
    numbered = seq.groupBy("pickup_warehouse_id", bucket).agg(F.count(F.lit(1)).alias("numbered"))
    trips = TR.enrich_trips(TR.assign_vehicles(seq), stage_grid(grid), stage_vehicles(vehicles))
    trips = TR.prep_minutes(TR.travel_baseline(trips))
    events = distinct_disruptions(stage_disruptions(disruptions, legacy))
    facts = TR.trips_at(trips, effects_at(events, as_of), as_of).withColumn("sla_met", TR.sla_met_expr())
    sums = K.service_sums(facts, ["pickup_warehouse_id", bucket])
    both = numbered.join(sums, ["pickup_warehouse_id", "bucket"], "full")
    return both.select(
        F.col("pickup_warehouse_id").alias("warehouse_id"),
        "bucket",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["numbered", "n", "prep", "travel", "met"]],
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
    )


def _add(*parts: DataFrame) -> DataFrame:
    rows = parts[0].select("warehouse_id", *SUMS)
    for p in parts[1:]:
        rows = rows.unionByName(p.select("warehouse_id", *SUMS))
    return rows.groupBy("warehouse_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMS])


def _batch(batch: DataFrame, batch_id: int, root: str, dims, as_of) -> None:
    spark = batch.sparkSession
    stamped = batch.select(*ORDER_COLUMNS).withColumn("day", F.to_date("created_at"))
    stamped.write.mode("overwrite").partitionBy("day").parquet(f"{root}/orders/batch_id={batch_id}")

    clock = _previous(spark, f"{root}/clock", CLOCK_SCHEMA, batch_id).first()
    frozen = _previous(spark, f"{root}/frozen", FROZEN_SCHEMA, batch_id)
    old_frontier = clock.frontier if clock else None
    seen = [t for t in (clock.newest if clock else None, batch.select(F.max("created_at")).first()[0]) if t is not None]
    if not seen:
        return
    newest = max(seen)
    frontier = (newest - LATENESS).replace(second=0, microsecond=0)

    stored = spark.read.parquet(f"{root}/orders").filter(F.col("batch_id") <= batch_id)
    if old_frontier is not None:
        stored = stored.filter(
            (F.col("day") >= F.lit(old_frontier.date())) & (F.col("created_at") >= F.lit(old_frontier).cast("timestamp_ntz"))
        )
    window = _window_sums(stored.select(*ORDER_COLUMNS), frozen, dims, as_of)
    window.persist()
    try:
        cut = F.lit(frontier).cast("timestamp_ntz")
        frozen_now = _add(frozen, window.filter(F.col("bucket") < cut))
        current = _add(frozen_now, window.filter(F.col("bucket") >= cut))
        frozen_now.write.mode("overwrite").parquet(f"{root}/frozen/batch_id={batch_id}")
        vehicles = dims[2]
        service = K.service_kpis_from_sums(current.filter(F.col("n") > 0), ["warehouse_id"])
        report = K.kpis_with_capacity(service, K.fleet_capacity(vehicles))
        report.write.mode("overwrite").parquet(f"{root}/report/batch_id={batch_id}")
        spark.createDataFrame([(frontier, newest)], CLOCK_SCHEMA).write.mode("overwrite").parquet(
            f"{root}/clock/batch_id={batch_id}"
        )
    finally:
        window.unpersist()


def run_warehouse_kpis(
    spark: SparkSession, source: str, dims, root: str, as_of=config.DEFAULT_AS_OF, per_trigger: int | str | None = 1
) -> DataFrame:
    """Streams orders from `source` and keeps the warehouse KPI report at `as_of` current.

    `dims` is (warehouses, grid_cells, vehicles, disruptions, legacy_disruptions),
    read whole. Returns the latest published report.
    """
    stream = read_stream(spark, source, DELIVERY_ORDERS, per_trigger)
    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
        lambda df, batch_id: _batch(df, batch_id, root, dims, as_of)
    )
    run_available(writer)
    log = read_log(spark, f"{root}/report", KPI_SCHEMA)
    last = log.select(F.max("batch_id")).scalar()
    return log.filter(F.col("batch_id") == last).drop("batch_id")
