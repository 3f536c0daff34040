SELECT pickup_warehouse_id AS warehouse_id, date_trunc('minute', created_at) AS ts_min, count(*) AS orders_min
FROM (SELECT DISTINCT * FROM delivery_orders) GROUP BY 1, 2
