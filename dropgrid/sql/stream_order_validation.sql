WITH c AS (SELECT order_id, count(*) AS copies FROM delivery_orders GROUP BY 1),
f AS (
  SELECT o.order_id,
         bool_or(o.dropoff_cell_id IS NULL) AS null_cell,
         bool_or(NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = o.pickup_warehouse_id)) AS unknown_warehouse,
         bool_or(o.dropoff_cell_id IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM grid_cells g WHERE g.cell_id = o.dropoff_cell_id)) AS unknown_cell
  FROM delivery_orders o GROUP BY 1
)
SELECT c.order_id, c.copies, f.null_cell, f.unknown_warehouse, f.unknown_cell
FROM c JOIN f USING (order_id)
WHERE c.copies > 1 OR f.null_cell OR f.unknown_warehouse OR f.unknown_cell
