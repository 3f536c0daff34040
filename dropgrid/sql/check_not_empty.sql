SELECT 'delivery_orders' AS relation,
       count(*) FILTER (WHERE created_at <= TIMESTAMP '2025-01-01 09:00:00') AS matching_rows,
       count(*) FILTER (WHERE created_at <= TIMESTAMP '2025-01-01 09:00:00') > 0 AS passed
FROM delivery_orders
