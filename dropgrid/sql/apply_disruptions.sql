SELECT d.order_id, TIMESTAMP '2025-01-01 09:00:00' AS as_of, d.depot_prep_penalty_min, w.weather_mult, r.route_penalty_min
FROM (@depot_penalty@) d
JOIN (@weather_factor@) w ON w.order_id = d.order_id AND w.pickup_warehouse_id = d.pickup_warehouse_id
JOIN (@route_penalty@) r ON r.order_id = d.order_id
