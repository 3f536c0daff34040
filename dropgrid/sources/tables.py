"""Declared schemas of the base tables and a typed loader for a folder of them."""

from __future__ import annotations

import os
import weakref
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WAREHOUSES = T.StructType(
    [
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DecimalType(18, 6)),
        T.StructField("lon", T.DecimalType(18, 6)),
        T.StructField("status", T.StringType()),
    ]
)

GRID_CELLS = T.StructType(
    [
        T.StructField("cell_id", T.LongType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("cell_status", T.StringType()),
    ]
)

VEHICLES = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("base_speed_kmh", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

DELIVERY_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("pickup_warehouse_id", T.LongType()),
        T.StructField("dropoff_cell_id", T.LongType()),
        T.StructField("items", T.IntegerType()),
        T.StructField("promised_at", T.TimestampNTZType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

DISRUPTIONS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("starts_at", T.TimestampNTZType()),
        T.StructField("ends_at", T.TimestampNTZType()),
        T.StructField("affected_warehouse_id", T.LongType()),
        T.StructField("affected_cells", T.ArrayType(T.LongType())),
    ]
)

LEGACY_DISRUPTIONS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("event_start", T.TimestampNTZType()),
        T.StructField("event_end", T.TimestampNTZType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

CLOCK_TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("label", T.StringType()),
    ]
)

CSV_DROP_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "warehouses": WAREHOUSES,
    "grid_cells": GRID_CELLS,
    "vehicles": VEHICLES,
    "delivery_orders": DELIVERY_ORDERS,
    "disruptions": DISRUPTIONS,
    "legacy_disruptions": LEGACY_DISRUPTIONS,
    "clock_ticks": CLOCK_TICKS,
    "csv_drop_lines": CSV_DROP_LINES,
}


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared schema."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b) and a.simpleString() == b.simpleString()


def check_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raises `SchemaMismatch` unless the file has every declared column with its declared type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for f in schema.fields:
        if f.name not in stored:
            raise SchemaMismatch(f"{path}: missing column {f.name}")
        if not _same_type(stored[f.name], f.dataType):
            raise SchemaMismatch(
                f"{path}: column {f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )


def scan_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Reads a Parquet table under its declared schema, without inferring or casting.

    The footers of all its files are read first; a column that is missing in
    one of them, or stored as another type, raises `SchemaMismatch`.
    """
    df = spark.read.schema(schema).parquet(location)
    with ThreadPool(16) as pool:
        pool.map(lambda path: check_file(spark, path, schema), df.inputFiles())
    return df


@dataclass
class Tables:
    """The base tables of one folder, each read on first use.

    `folder` holds one Parquet file or directory per table, named after it.
    """

    spark: SparkSession
    folder: str
    refresh: bool = False

    def path(self, name: str) -> str:
        """Where table `name` is stored in the folder."""
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """The table under its declared schema, listed afresh on every call.

        Each file's stored schema is checked once per session; files that came
        since are checked on the next call.
        """
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        checked = _CHECKED.setdefault(self.spark, set())
        new = [f for f in df.inputFiles() if self.refresh or f not in checked]
        for path in new:
            check_file(self.spark, path, SCHEMAS[name])
        checked.update(new)
        return df

    @property
    def warehouses(self) -> DataFrame:
        """The warehouses table."""
        return self.table("warehouses")

    @property
    def grid_cells(self) -> DataFrame:
        """The grid_cells table."""
        return self.table("grid_cells")

    @property
    def vehicles(self) -> DataFrame:
        """The vehicles table."""
        return self.table("vehicles")

    @property
    def delivery_orders(self) -> DataFrame:
        """The delivery_orders table."""
        return self.table("delivery_orders")

    @property
    def disruptions(self) -> DataFrame:
        """The disruptions table."""
        return self.table("disruptions")

    @property
    def legacy_disruptions(self) -> DataFrame:
        """The legacy_disruptions table."""
        return self.table("legacy_disruptions")

    @property
    def clock_ticks(self) -> DataFrame:
        """The clock_ticks table."""
        return self.table("clock_ticks")

    @property
    def csv_drop_lines(self) -> DataFrame:
        """The csv_drop_lines table."""
        return self.table("csv_drop_lines")


_CHECKED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def load_tables(spark: SparkSession, folder: str, refresh: bool = False) -> Tables:
    """The tables of `folder`, read lazily under their declared schemas.

    Each table's stored schema is checked once per session (again with
    refresh=True); every read lists the folder afresh.
    """
    return Tables(spark, folder, refresh)
