SELECT order_id, created_at, pickup_warehouse_id, dropoff_cell_id, items, promised_at, delivered_at, status
FROM delivery_orders
