"""Approximate reports against exact brute force, within their stated error."""

import math

from pyspark.sql import functions as F

from dropgrid import jobs
from dropgrid.operators.staging import distinct_orders
from dropgrid.sources.tables import load_tables


def test_quantiles_rank_within_tolerance(spark, sf001):
    got = {r.warehouse_id: r for r in jobs.approx_delivery_quantiles(spark, sf001).collect()}
    trips = jobs.vehicle_trips(spark, sf001).select(
        "pickup_warehouse_id", (F.col("total_prep_min") + F.col("travel_min")).alias("m")
    )
    values = {}
    for r in trips.collect():
        values.setdefault(r.pickup_warehouse_id, []).append(r.m)
    assert set(got) == set(values)
    for wh, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[wh].trips == n
        for q, v in ((0.5, got[wh].p50_min), (0.9, got[wh].p90_min), (0.99, got[wh].p99_min)):
            assert v in vs
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)  # ranks this value can take
            slack = 0.01 * n + 1
            assert lo - slack <= q * n <= hi + slack, (wh, q, v)


def test_distinct_cells_within_five_percent(spark, sf001):
    got = {(r.warehouse_id, r.day): r for r in jobs.approx_distinct_cells(spark, sf001).collect()}
    o = distinct_orders(load_tables(spark, sf001).delivery_orders)
    exact = o.groupBy(F.col("pickup_warehouse_id").alias("warehouse_id"), F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("dropoff_cell_id").alias("cells")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r.warehouse_id, r.day)]
        assert g.orders == r.orders
        assert abs(g.approx_cells - r.cells) <= math.ceil(0.05 * r.cells)
