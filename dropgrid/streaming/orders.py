"""Streaming order jobs: per-minute counts and order validation.

Orders may arrive late and repeated, however much later. Each micro-batch is
therefore stored by the orders' creation day, and the days that it touches are
counted anew from all that has arrived for them. Nothing is dropped for being
late, a batch costs the size of the days it touches, and the result does not
depend on how the orders were split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropgrid.functions import minute_floor
from dropgrid.operators.staging import ORDER_COLUMNS
from dropgrid.sources.tables import DELIVERY_ORDERS
from dropgrid.streaming.common import read_log, read_stream, run_available

NO_DAY = "none"


def _day() -> Column:
    return F.coalesce(F.to_date("created_at").cast("string"), F.lit(NO_DAY))


def _write_days(df: DataFrame, root: str, *more: str) -> None:
    """Writes rows by day, replacing only the partitions that they fall in."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day", *more).parquet(root)


def arrived(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Stores a micro-batch and returns all orders so far of the days it touches, with their day.

    A batch that is run again replaces its own rows.
    """
    spark = batch.sparkSession
    rows = batch.select(*ORDER_COLUMNS, _day().alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
    _write_days(rows, f"{root}/orders", "batch_id")
    days = [r.day for r in rows.select("day").distinct().collect()]
    schema = T.StructType([*DELIVERY_ORDERS.fields, T.StructField("day", T.StringType()), T.StructField("batch_id", T.LongType())])
    # Only the folders of these days are listed, however many others there are.
    reader = spark.read.schema(schema).option("basePath", f"{root}/orders")
    return reader.parquet(*[f"{root}/orders/day={day}" for day in days]).drop("batch_id")


def _run(spark: SparkSession, source: str, root: str, per_trigger: int | str | None, each_batch) -> None:
    stream = read_stream(spark, source, DELIVERY_ORDERS, per_trigger)
    run_available(stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(each_batch))


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("ts_min", T.TimestampNTZType()),
        T.StructField("orders_min", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)


def run_orders_per_minute(spark: SparkSession, source: str, root: str, per_trigger: int | str | None = 1) -> DataFrame:
    """Runs the count stream over the files available at `source`; returns the current counts."""

    def count(batch: DataFrame, batch_id: int) -> None:
        minute = minute_floor(F.col("created_at")).alias("ts_min")
        distinct = arrived(batch, batch_id, root).distinct()
        counts = distinct.groupBy("day", F.col("pickup_warehouse_id").alias("warehouse_id"), minute)
        _write_days(counts.agg(F.count(F.lit(1)).alias("orders_min")), f"{root}/counts")

    _run(spark, source, root, per_trigger, count)
    return read_log(spark, f"{root}/counts", COUNT_SCHEMA).select("warehouse_id", "ts_min", "orders_min")


FLAGS = ["null_cell", "unknown_warehouse", "unknown_cell"]

REPORT_SCHEMA = T.StructType(
    [
        *DELIVERY_ORDERS.fields,
        T.StructField("copies", T.LongType()),
        *[T.StructField(f, T.BooleanType()) for f in FLAGS],
        T.StructField("day", T.StringType()),
    ]
)


def _any_flag() -> Column:
    return F.col("null_cell") | F.col("unknown_warehouse") | F.col("unknown_cell")


def flagged_orders(orders: DataFrame, warehouses: DataFrame, grid: DataFrame) -> DataFrame:
    """Each distinct order row with its number of copies and problem flags."""
    wh = warehouses.select(F.col("warehouse_id").alias("pickup_warehouse_id"), F.lit(True).alias("_wh")).distinct()
    cells = grid.select(F.col("cell_id").alias("dropoff_cell_id"), F.lit(True).alias("_cell")).distinct()
    counted = orders.groupBy("day", *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.join(wh, "pickup_warehouse_id", "left").join(cells, "dropoff_cell_id", "left").select(
        *ORDER_COLUMNS,
        "copies",
        F.col("dropoff_cell_id").isNull().alias("null_cell"),
        F.col("_wh").isNull().alias("unknown_warehouse"),
        (F.col("dropoff_cell_id").isNotNull() & F.col("_cell").isNull()).alias("unknown_cell"),
        "day",
    )


def run_order_validation(
    spark: SparkSession, source: str, warehouses: DataFrame, grid: DataFrame, root: str, per_trigger: int | str | None = 1
) -> DataFrame:
    """Runs validation over the files at `source`; returns orders with repeats or problems."""

    def validate(batch: DataFrame, batch_id: int) -> None:
        _write_days(flagged_orders(arrived(batch, batch_id, root), warehouses, grid), f"{root}/report")

    _run(spark, source, root, per_trigger, validate)
    report = read_log(spark, f"{root}/report", REPORT_SCHEMA)
    per_order = report.groupBy("order_id").agg(
        F.sum("copies").cast("bigint").alias("copies"), *[F.bool_or(f).alias(f) for f in FLAGS]
    )
    return per_order.filter((F.col("copies") > 1) | _any_flag())


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Accepted orders, each exactly once."""
    return read_log(spark, f"{root}/report", REPORT_SCHEMA).filter(~_any_flag()).select(*ORDER_COLUMNS)


def quarantined_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a problem or with copies, once each, with their flags."""
    report = read_log(spark, f"{root}/report", REPORT_SCHEMA)
    return report.filter(_any_flag() | (F.col("copies") > 1)).drop("day", "batch_id")
