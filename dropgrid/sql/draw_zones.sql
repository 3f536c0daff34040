WITH RECURSIVE area AS (
  SELECT pickup_warehouse_id AS warehouse_id, cell_id, x, y, count(DISTINCT order_id) AS orders
  FROM delivery_orders JOIN warehouses ON warehouse_id = pickup_warehouse_id JOIN grid_cells ON cell_id = dropoff_cell_id GROUP BY ALL
),
parts AS (
  SELECT *, 0 AS cut, 0 AS part FROM area
  UNION ALL
  SELECT warehouse_id, cell_id, x, y, orders, cut + 1,
    2 * part + (2 * (sum(orders) OVER (PARTITION BY warehouse_id, part ORDER BY a, b, cell_id) - orders) >= sum(orders) OVER (PARTITION BY warehouse_id, part))::INT
  FROM (
    SELECT *, CASE WHEN wide THEN x ELSE y END AS a, CASE WHEN wide THEN y ELSE x END AS b
    FROM (SELECT *, max(x) OVER p - min(x) OVER p >= max(y) OVER p - min(y) OVER p AS wide FROM parts WHERE cut < 3 WINDOW p AS (PARTITION BY warehouse_id, part))
  )
)
SELECT warehouse_id, cell_id, part + 1 AS zone, orders FROM parts WHERE cut = 3
