SELECT CAST((w.warehouse_id - 1) * 8 + s.slot AS BIGINT) AS vehicle_id, w.warehouse_id,
       10 AS capacity, 30 AS base_speed_kmh, 'active' AS status
FROM warehouses w, range(1, 9) s(slot)
