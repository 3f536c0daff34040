"""CSV parsing, typed scans and table refresh."""

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dropgrid import jobs
from dropgrid.sources import store
from dropgrid.sources.tables import DELIVERY_ORDERS, SchemaMismatch, scan_table

LINES = "file_name string, line_no bigint, line string"


def _brute_reason(line: str, layout) -> str | None:
    """Independent check of one line with Python's csv module."""
    try:
        fields = next(csv.reader([line], quoting=csv.QUOTE_NOTNULL, strict=True))
    except csv.Error:
        return "field_count"
    if len(fields) != len(layout):
        return "field_count"
    for f, v in zip(layout, fields):
        if v is None:
            continue
        if f.kind in ("bigint", "int"):
            try:
                x = int(v.strip())
                limit = 2**63 if f.kind == "bigint" else 2**31
                if not -limit <= x < limit:
                    return "bad_value"
            except ValueError:
                return "bad_value"
        elif f.kind == "timestamp":
            try:
                if len(v) != 19:
                    return "bad_value"
                dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return "bad_value"
        elif f.kind == "array":
            inner = v.strip()
            if not (inner.startswith("{") and inner.endswith("}")):
                return "bad_value"
            body = inner[1:-1].replace(" ", "")
            if body:
                for item in body.split(","):
                    if item.upper() != "NULL":
                        try:
                            int(item)
                        except ValueError:
                            return "bad_value"
    for f, v in zip(layout, fields):
        if f.required and v is None:
            return "missing_value"
    return None


def test_read_csv_fails_on_first_malformed_line(spark, sf001):
    with pytest.raises(jobs.MalformedCsv, match=r"orders\.csv line \d+"):
        jobs.read_csv(spark, sf001)


def test_scan_table_rejects_other_types(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "order_id int, status string")
    path = str(tmp_path / "t.parquet")
    df.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, path, DELIVERY_ORDERS)


def test_scan_table_keeps_rows(spark, sf001):
    df = jobs.scan_table(spark, sf001)
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in DELIVERY_ORDERS.fields]
    raw = spark.read.parquet(os.path.join(sf001, "delivery_orders.parquet"))
    assert df.count() == raw.count()
    assert df.exceptAll(raw.select(*df.columns)).count() == 0


def test_replace_table_swaps_whole_content(spark, tmp_path):
    target = "refresh_test.items"
    loc = str(tmp_path / "items")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    assert store.replace_table(first, target, loc) == 3
    assert store.replace_table(first, target, loc) == 3
    assert sorted(spark.table(target).collect()) == sorted(first.collect())
    second = spark.createDataFrame([(9, "z")], "k int, v string")
    store.replace_table(second, target, loc)
    assert [tuple(r) for r in spark.table(target).collect()] == [(9, "z")]
    # A write that fails while computing leaves the old content readable.
    failing = second.select((F.col("k") / F.lit(0)).cast("int").alias("k"), "v")
    with pytest.raises(Exception):
        store.replace_table(failing, target, loc)
    assert [tuple(r) for r in spark.table(target).collect()] == [(9, "z")]


def test_partition_overwrite_is_repeatable(spark, tmp_path):
    target = "partition_test.lines"
    loc = str(tmp_path / "lines")
    a = spark.createDataFrame([(1, "d1"), (2, "d1"), (3, "d2")], "k int, drop_folder string")
    store.overwrite_partitions(a, target, ["drop_folder"], loc)
    store.overwrite_partitions(a.filter("drop_folder = 'd1'"), target, ["drop_folder"], loc)
    assert sorted(r.k for r in spark.table(target).collect()) == [1, 2, 3]


def test_publish_views_registers_relations(spark, sf001):
    out = {r.relation: r.column_count for r in jobs.publish_views(spark, sf001).collect()}
    assert list(out.values()) == [5, 5, 4, 9, 7, 12, 26, 12, 7, 5, 4]
    assert spark.sql("SELECT count(*) FROM agg_kpis_warehouse").first()[0] == jobs.warehouse_kpis(spark, sf001).count()
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM global_temp.fct_forecast_minute").first()[0] == 120 * 60


def test_smoke_checks_pass(spark, sf001):
    rows = {r.check: (r.value, r.passed) for r in jobs.smoke_checks(spark, sf001).collect()}
    assert rows["kpi_columns"] == (2, True)
    assert all(p for _, p in rows.values())
    assert rows["forecast_after_clock_move"][0] == rows["forecast_not_empty"][0]


def test_later_reads_see_new_files(spark):
    folder = tempfile.mkdtemp(prefix="dropgrid-refresh-")
    orders = os.path.join(folder, "delivery_orders.parquet")
    rows = [(1, dt.datetime(2025, 1, 1, 9), 1, 5, 1, dt.datetime(2025, 1, 1, 9, 30), None, "assigned")]
    spark.createDataFrame(rows, DELIVERY_ORDERS).write.parquet(orders)
    assert jobs.scan_table(spark, folder).count() == 1
    more = [(2, dt.datetime(2025, 1, 1, 10), 1, 5, 1, dt.datetime(2025, 1, 1, 10, 30), None, "assigned")]
    spark.createDataFrame(more, DELIVERY_ORDERS).write.mode("append").parquet(orders)
    assert jobs.scan_table(spark, folder).count() == 2
