"""Streams over orders split into several files must end where the batch jobs are."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dropgrid import jobs
from dropgrid.operators import forecast as FC
from dropgrid.operators.staging import distinct_orders
from dropgrid.sources.tables import load_tables
from dropgrid.streaming import orders as SO
from dropgrid.streaming import live_kpis as LK


# Jobs on the order stream, each with the name of its state.
STREAM_JOBS = [
    ("stream_orders_per_minute", "orders_per_minute"),
    ("stream_order_validation", "order_validation"),
    ("stream_warehouse_kpis", "live_kpis_2025-01-01T090000"),
]


def _split(src: str, parts: int) -> str:
    """Copies a table into `parts` files in row (arrival) order, oldest file first."""
    out = tempfile.mkdtemp(prefix="dropgrid-stream-src-")
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_orders(sf001):
    return _split(os.path.join(sf001, "delivery_orders.parquet"), 4)


def test_counts_stream_equals_batch(spark, sf001, split_orders):
    root = tempfile.mkdtemp(prefix="dropgrid-stream-")
    got = SO.run_orders_per_minute(spark, split_orders, root)
    expected = FC.orders_per_minute(distinct_orders(load_tables(spark, sf001).delivery_orders))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_counts_stream_resumes_without_double_counting(spark, sf001, split_orders):
    staged = tempfile.mkdtemp(prefix="dropgrid-stream-src-")
    names = sorted(os.listdir(split_orders))
    root = tempfile.mkdtemp(prefix="dropgrid-stream-")
    for name in names[:2]:
        os.link(os.path.join(split_orders, name), os.path.join(staged, name))
    SO.run_orders_per_minute(spark, staged, root)
    for name in names[2:]:
        os.link(os.path.join(split_orders, name), os.path.join(staged, name))
    got = SO.run_orders_per_minute(spark, staged, root)
    expected = jobs.orders_per_minute(spark, sf001)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_validation_stream_equals_brute_force(spark, sf001, split_orders):
    t = load_tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="dropgrid-stream-")
    got = SO.run_order_validation(spark, split_orders, t.warehouses, t.grid_cells, root)
    o = t.delivery_orders
    copies = o.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
    wh = t.warehouses.select(F.col("warehouse_id").alias("pickup_warehouse_id"), F.lit(1).alias("_w"))
    cells = t.grid_cells.select(F.col("cell_id").alias("dropoff_cell_id"), F.lit(1).alias("_c"))
    flags = (
        o.join(wh, "pickup_warehouse_id", "left")
        .join(cells, "dropoff_cell_id", "left")
        .groupBy("order_id")
        .agg(
            F.bool_or(F.col("dropoff_cell_id").isNull()).alias("null_cell"),
            F.bool_or(F.col("_w").isNull()).alias("unknown_warehouse"),
            F.bool_or(F.col("dropoff_cell_id").isNotNull() & F.col("_c").isNull()).alias("unknown_cell"),
        )
    )
    expected = copies.join(flags, "order_id").filter(
        (F.col("copies") > 1) | F.col("null_cell") | F.col("unknown_warehouse") | F.col("unknown_cell")
    )
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    clean = SO.clean_orders(spark, root)
    assert clean.count() == clean.select("order_id").distinct().count()
    accepted = copies.join(flags, "order_id").filter(~(F.col("null_cell") | F.col("unknown_warehouse") | F.col("unknown_cell")))
    assert clean.count() == accepted.count()


def test_kpi_stream_equals_batch(spark, sf001, split_orders):
    t = load_tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="dropgrid-stream-")
    dims = (t.warehouses, t.grid_cells, t.vehicles, t.disruptions, t.legacy_disruptions)
    got = LK.run_warehouse_kpis(spark, split_orders, dims, root)
    expected = jobs.warehouse_kpis(spark, sf001)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def _folder_of(sf: str, orders: str) -> str:
    """The tables of `sf` with its orders taken from the folder `orders`."""
    folder = tempfile.mkdtemp(prefix="dropgrid-stream-tables-")
    for name in os.listdir(sf):
        os.symlink(orders if name == "delivery_orders.parquet" else os.path.join(sf, name), os.path.join(folder, name))
    return folder
