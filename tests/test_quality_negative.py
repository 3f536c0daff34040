"""Data checks pass on clean tables and catch each kind of corruption."""

import datetime as dt
import tempfile

from dropgrid import jobs
from tests import golden as G


def _report(spark, folder):
    return {(r.test, r.relation, r.column_name): r.failures for r in jobs.quality_report(spark, folder).collect()}


def test_clean_tables_pass(spark):
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-quality-"))
    report = _report(spark, folder)
    assert len(report) == 18 and set(report.values()) == {0}
    assert jobs.check_unique(spark, folder).count() == 0
    assert jobs.check_not_null(spark, folder).count() == 0
    assert jobs.check_relationship(spark, folder).count() == 0
    assert all(r.passed for r in jobs.check_constraints(spark, folder).collect())


def test_corruptions_are_caught(spark):
    # Made-up corruptions: a repeated order id, a NULL drop-off cell, an orphan
    # warehouse and an orphan cell.
    orders = list(G.ORDERS)
    c = G.at(8, 0)
    orders.append(orders[0])
    orders.append((20, c, 1, None, 1, c + dt.timedelta(minutes=30), None, "assigned"))
    orders.append((21, c, 999, 5, 1, c + dt.timedelta(minutes=30), None, "assigned"))
    orders.append((22, c, 1, 5000, 1, c + dt.timedelta(minutes=30), None, "assigned"))
    folder = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-quality-"), orders=orders)
    report = _report(spark, folder)
    assert report[("unique", "delivery_orders", "order_id")] == 1
    assert report[("not_null", "delivery_orders", "dropoff_cell_id")] == 1
    assert report[("relationships", "delivery_orders", "pickup_warehouse_id")] == 1
    assert report[("relationships", "delivery_orders", "dropoff_cell_id")] == 1
    assert report[("unique", "order_sla", "order_id")] == 0
    assert [(r.order_id, r.occurrences) for r in jobs.check_unique(spark, folder).collect()] == [(1, 2)]
    assert [r.order_id for r in jobs.check_not_null(spark, folder).collect()] == [20]
    assert [(r.dropoff_cell_id, r.child_rows) for r in jobs.check_relationship(spark, folder).collect()] == [(5000, 1)]
    pk = {r.column_name: r.violating_rows for r in jobs.check_constraints(spark, folder).collect()}
    assert pk["order_id"] == 2 and pk["dropoff_cell_id"] == 1


def test_constraint_gate_refuses_a_failing_load(spark):
    clean = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-quality-"))
    jobs.check_constraints(spark, clean, target="gate_test.orders")
    assert spark.table("gate_test.orders").count() == len(G.ORDERS)
    c = G.at(8, 0)
    bad = list(G.ORDERS) + [(30, c, 1, None, 1, c, None, "assigned")]  # made-up row with a NULL cell
    dirty = G.write_tables(spark, tempfile.mkdtemp(prefix="dropgrid-quality-"), orders=bad)
    report = {r.column_name: r.passed for r in jobs.check_constraints(spark, dirty, target="gate_test.orders").collect()}
    assert report["dropoff_cell_id"] is False
    assert spark.table("gate_test.orders").count() == len(G.ORDERS)
