SELECT DISTINCT pickup_warehouse_id AS warehouse_id,
       CAST(hour(created_at) * 60 + minute(created_at) AS INTEGER) AS minute_of_day,
       CAST(1.0 AS DOUBLE) AS base_rate_per_min
FROM delivery_orders
