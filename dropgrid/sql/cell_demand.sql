SELECT o.dropoff_cell_id, g.x, g.y, o.hour_of_day, o.orders, o.items
FROM (
    SELECT dropoff_cell_id, hour(created_at) AS hour_of_day, count(*) AS orders, sum(items) AS items
    FROM (SELECT DISTINCT * FROM delivery_orders)
    GROUP BY 1, 2
) o
LEFT JOIN grid_cells g ON g.cell_id = o.dropoff_cell_id
