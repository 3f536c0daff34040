SELECT s.ts, s.warehouse_id,
       CAST(0.7 * COALESCE(r.recent_rate_per_min, 0.0) + 0.3 * COALESCE(p.base_rate_per_min, 0.0) AS DOUBLE)
         AS forecast_orders_per_min
FROM (@minute_spine@) s
LEFT JOIN (@recent_rate@) r ON r.warehouse_id = s.warehouse_id
LEFT JOIN (@minute_profile@) p ON p.warehouse_id = s.warehouse_id AND p.minute_of_day = s.minute_of_day
