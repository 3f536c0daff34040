SELECT vehicle_id, warehouse_id, capacity, base_speed_kmh, status FROM vehicles
