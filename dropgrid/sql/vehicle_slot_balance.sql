WITH a AS (
  SELECT s.*, o.dropoff_cell_id,
         EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = s.vehicle_id) AS has_v,
         EXISTS (SELECT 1 FROM grid_cells g WHERE g.cell_id = o.dropoff_cell_id) AS has_c
  FROM (@assign_vehicles@) s JOIN (SELECT DISTINCT order_id, dropoff_cell_id FROM delivery_orders) o USING (order_id)
),
slots AS (
  SELECT pickup_warehouse_id, min(n) AS min_slot_orders, max(n) AS max_slot_orders
  FROM (SELECT pickup_warehouse_id, vehicle_index, count(*) AS n FROM a GROUP BY 1, 2) GROUP BY 1
)
SELECT a.pickup_warehouse_id AS warehouse_id, count(*) AS numbered_orders,
       count(*) FILTER (WHERE has_v AND has_c) AS trips,
       count(*) FILTER (WHERE NOT has_v) AS without_vehicle,
       count(*) FILTER (WHERE has_v AND NOT has_c) AS without_cell,
       any_value(slots.min_slot_orders) AS min_slot_orders, any_value(slots.max_slot_orders) AS max_slot_orders
FROM a JOIN slots USING (pickup_warehouse_id)
GROUP BY a.pickup_warehouse_id
