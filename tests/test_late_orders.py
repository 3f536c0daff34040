"""Order streams keep rows however late they come. All orders are made up for the test."""

import datetime as dt
import os
import tempfile

from dropgrid.sources.tables import DELIVERY_ORDERS
from dropgrid.streaming import orders as SO
from tests import golden as G


def _order(order_id: int, created: dt.datetime):
    return (order_id, created, 1, 56, 1, created + dt.timedelta(minutes=30), None, "assigned")


def test_late_copies_late_orders_and_a_future_order(spark):
    source, root = (tempfile.mkdtemp(prefix="dropgrid-late-") for _ in range(2))
    early, later, future = dt.datetime(2024, 12, 1, 8), dt.datetime(2024, 12, 12, 8), dt.datetime(2031, 1, 1)
    batches = [[_order(1, early)], [_order(9, future)], [_order(3, later)], [_order(1, early), _order(2, early)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, DELIVERY_ORDERS).coalesce(1).write.parquet(f"{source}/tmp-{i}")
        part = next(f for f in os.listdir(f"{source}/tmp-{i}") if f.endswith(".parquet"))
        os.replace(f"{source}/tmp-{i}/{part}", f"{source}/{i}.parquet")
        os.utime(f"{source}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    counts = SO.run_orders_per_minute(spark, f"{source}/*.parquet", f"{root}/counts")
    assert sorted((r.ts_min, r.orders_min) for r in counts.collect()) == [(early, 2), (later, 1), (future, 1)]
    warehouses = spark.createDataFrame(G.WAREHOUSES, "warehouse_id long, name string, lat decimal(18,6), lon decimal(18,6), status string")
    grid = spark.createDataFrame(G.GRID, "cell_id long, x int, y int, cell_status string")
    report = SO.run_order_validation(spark, f"{source}/*.parquet", warehouses, grid, f"{root}/report")
    assert [(r.order_id, r.copies) for r in report.collect()] == [(1, 2)]
