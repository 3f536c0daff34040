SELECT o.dropoff_cell_id, count(*) AS child_rows
FROM delivery_orders o
WHERE o.dropoff_cell_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM grid_cells g WHERE g.cell_id = o.dropoff_cell_id)
GROUP BY 1
