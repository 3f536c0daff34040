SELECT 'delivery_raw.delivery_orders' AS target, count(*) AS rows_written FROM delivery_orders
