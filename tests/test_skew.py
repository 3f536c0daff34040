"""Correct results when one warehouse, minute or repeated row dominates."""

import datetime as dt
import tempfile

from dropgrid import jobs
from dropgrid.sql import reference_sql
from tests import golden as G
from tests.compare import assert_same_rows


def _skewed_orders():
    # Made-up orders: warehouse 1 gets a third of them, many in one minute with
    # tied timestamps, and one row is repeated 3,000 times.
    rows = []
    oid = 1
    for i in range(6000):
        wh = 1 if i % 3 == 0 else 2 + i % 2
        minute = 600 if (wh == 1 and i % 2 == 0) else i % 1440
        created = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute, seconds=(i * 7) % 3)
        cell = G.cell((i % 10) - 5, (i // 10) % 10 - 5)
        rows.append((oid, created, wh, cell, 1 + i % 5, created + dt.timedelta(minutes=30), None, "assigned"))
        oid += 1
    rows += [rows[0]] * 3000
    return rows


def test_numbering_under_skew_matches_one_window(spark):
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-skew-"), orders=_skewed_orders())
    for name in ["sequence_orders", "assign_vehicles"]:
        assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))


def _hot_instant_orders():
    # Made-up orders: a third of them share one warehouse and one exact instant.
    rows = []
    for i in range(1, 9001):
        hot = i % 3 == 0
        created = dt.datetime(2025, 1, 1, 8, 30) if hot else dt.datetime(2025, 1, 1) + dt.timedelta(seconds=37 * i)
        wh = 1 if hot else 2 + i % 2
        cell = G.cell((i % 10) - 5, (i // 10) % 10 - 5)
        rows.append((10_000_000 - i * 7, created, wh, cell, 1, created + dt.timedelta(minutes=30), None, "assigned"))
    return rows


def test_range_numbering_matches_one_window(spark, sf001):
    from dropgrid.operators import staging as S
    from dropgrid.operators import trips as TR
    from dropgrid.sources.tables import load_tables

    for folder in (sf001, G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-skew-"), orders=_hot_instant_orders())):
        t = load_tables(spark, folder)
        seq = TR.sequence_orders(
            S.distinct_orders(t.delivery_orders, TR.DISPATCH_COLUMNS), S.stage_warehouses(t.warehouses), numbering="range"
        ).select("order_id", "pickup_warehouse_id", "created_at", "wh_lat", "wh_lon", "seq_in_wh")
        assert_same_rows(seq, folder, reference_sql("sequence_orders"))
        tables = (t.warehouses, t.grid_cells, t.vehicles, t.delivery_orders, t.disruptions, t.legacy_disruptions)
        by_range = TR.vehicle_trips(*tables, numbering="range")
        by_minute = TR.vehicle_trips(*tables)
        assert by_range.exceptAll(by_minute).isEmpty() and by_minute.exceptAll(by_range).isEmpty()


def test_range_partitions_split_a_hot_instant(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(_hot_instant_orders(), "order_id long, created_at timestamp_ntz, pickup_warehouse_id long, "
                               "dropoff_cell_id long, items int, promised_at timestamp_ntz, delivered_at timestamp_ntz, status string")
    parts = df.repartitionByRange(8, "pickup_warehouse_id", "created_at", "order_id").groupBy(F.spark_partition_id()).count()
    sizes = [r["count"] for r in parts.collect()]
    # The hot instant is 3,000 of 9,000 rows; no partition holds it whole.
    assert max(sizes) < 3000
