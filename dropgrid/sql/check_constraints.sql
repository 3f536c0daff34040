WITH v AS (
  SELECT 'primary_key' AS "constraint", 'order_id' AS column_name,
         (SELECT count(*) FROM delivery_orders o
          WHERE o.order_id IS NULL
             OR o.order_id IN (SELECT order_id FROM delivery_orders GROUP BY 1 HAVING count(*) > 1)) AS violating_rows
  UNION ALL SELECT 'not_null', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM delivery_orders
  UNION ALL SELECT 'not_null', 'pickup_warehouse_id', count(*) FILTER (WHERE pickup_warehouse_id IS NULL) FROM delivery_orders
  UNION ALL SELECT 'not_null', 'dropoff_cell_id', count(*) FILTER (WHERE dropoff_cell_id IS NULL) FROM delivery_orders
  UNION ALL SELECT 'not_null', 'items', count(*) FILTER (WHERE items IS NULL) FROM delivery_orders
  UNION ALL SELECT 'not_null', 'promised_at', count(*) FILTER (WHERE promised_at IS NULL) FROM delivery_orders
  UNION ALL SELECT 'not_null', 'status', count(*) FILTER (WHERE status IS NULL) FROM delivery_orders
)
SELECT "constraint", column_name, CAST(violating_rows AS BIGINT) AS violating_rows, violating_rows = 0 AS passed FROM v
