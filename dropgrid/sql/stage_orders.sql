SELECT order_id, created_at, pickup_warehouse_id, dropoff_cell_id, items, promised_at, delivered_at, status,
       CAST(hour(created_at) * 60 + minute(created_at) AS INTEGER) AS minute_of_day
FROM delivery_orders
