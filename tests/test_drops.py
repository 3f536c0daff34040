"""Loading several CSV drop folders: order, all-or-nothing files and repeat loads."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from dropgrid import jobs

ORDERS_HEADER = "order_id,created_at,pickup_warehouse_id,dropoff_cell_id,items,promised_at,delivered_at,status"
EVENTS_HEADER = "event_id,event_type,severity,starts_at,ends_at,affected_warehouse_id,affected_cells"

# Lines made up for the test. drop-a: orders valid, events with a bad line.
# drop-b: orders with a bad line, events valid.
DROPS = {
    "drop-a/orders.csv": [
        ORDERS_HEADER,
        "1,2024-12-05 10:00:00,101,5,2,2024-12-05 10:30:00,,assigned",
        '2,2024-12-05 11:00:00,102,6,1,2024-12-05 11:30:00,2024-12-05 11:25:00,"in ""transit"""',
    ],
    "drop-a/events.csv": [EVENTS_HEADER, "10,depot_down,high,2024-12-05 10:00:00,not a time,101,"],
    "drop-b/orders.csv": [ORDERS_HEADER, "3,2024-12-06 10:00:00,101,5,2,2024-12-06 10:30:00,,assigned,extra"],
    "drop-b/events.csv": [EVENTS_HEADER, '11,route_closed,low,2024-12-06 10:00:00,2024-12-06 11:00:00,,"{5,6}"'],
}


def _lines(drops):
    rows = [(f, i + 1, line) for f, lines in drops.items() for i, line in enumerate(lines)]
    return pa.table({"file_name": [r[0] for r in rows], "line_no": [r[1] for r in rows], "line": [r[2] for r in rows]})


def _folder(drops) -> str:
    folder = tempfile.mkdtemp(prefix="dropgrid-drops-")
    pq.write_table(_lines(drops), os.path.join(folder, "csv_drop_lines.parquet"))
    return folder


def test_each_file_loads_whole_or_not_at_all(spark):
    folder = _folder(DROPS)
    report = {r.file_name: r for r in jobs.csv_drop_load(spark, folder, namespace="drops_test").collect()}
    assert {f: (r.accepted, r.data_lines, r.loaded_rows) for f, r in report.items()} == {
        "drop-a/orders.csv": (True, 2, 2),
        "drop-a/events.csv": (False, 1, 0),
        "drop-b/orders.csv": (False, 1, 0),
        "drop-b/events.csv": (True, 1, 1),
    }
    orders = sorted((r.order_id, r.status) for r in spark.table("drops_test.delivery_orders").collect())
    assert orders == [(1, "assigned"), (2, 'in "transit"')]
    events = [(r.event_id, r.affected_cells) for r in spark.table("drops_test.disruptions").collect()]
    assert events == [(11, [5, 6])]


def test_good_folders_all_remain(spark):
    order = "{i},2024-12-05 10:00:00,101,5,2,2024-12-05 10:30:00,,assigned"
    drops = {f"day-{i}/orders.csv": [ORDERS_HEADER, order.format(i=i)] for i in range(3)}
    jobs.csv_drop_load(spark, _folder(drops), namespace="drops_all_test")
    corrected = {"day-1/orders.csv": [ORDERS_HEADER, order.format(i=7)], "day-2/orders.csv": [ORDERS_HEADER, "not an order"]}
    jobs.csv_drop_load(spark, _folder(corrected), namespace="drops_all_test")
    assert sorted(r.order_id for r in spark.table("drops_all_test.delivery_orders").collect()) == [0, 2, 7]


def test_quarantine_load_is_repeatable(spark):
    folder = _folder(DROPS)
    first = sorted(tuple(r) for r in jobs.csv_quarantine_load(spark, folder, namespace="lines_test").collect())
    again = sorted(tuple(r) for r in jobs.csv_quarantine_load(spark, folder, namespace="lines_test").collect())
    assert first == again
    assert sorted(r.order_id for r in spark.table("lines_test.delivery_orders").collect()) == [1, 2]
    quarantined = sorted((r.file_name, r.reason) for r in spark.table("lines_test.quarantine").collect())
    assert quarantined == [("drop-a/events.csv", "bad_value"), ("drop-b/orders.csv", "field_count")]
