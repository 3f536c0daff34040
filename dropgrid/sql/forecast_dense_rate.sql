WITH recent AS (
  SELECT warehouse_id, CAST(sum(orders_min) AS DOUBLE) / 120 AS r
  FROM (@orders_per_minute@)
  WHERE ts_min >= TIMESTAMP '2025-01-01 09:00:00' - INTERVAL 120 MINUTE AND ts_min < TIMESTAMP '2025-01-01 09:00:00'
  GROUP BY 1
),
f AS (
  SELECT s.ts, s.warehouse_id,
         CAST(0.7 * COALESCE(r.r, 0.0) + 0.3 * COALESCE(p.base_rate_per_min, 0.0) AS DOUBLE) AS forecast_orders_per_min
  FROM (@minute_spine@) s
  LEFT JOIN recent r ON r.warehouse_id = s.warehouse_id
  LEFT JOIN (@minute_profile@) p ON p.warehouse_id = s.warehouse_id AND p.minute_of_day = s.minute_of_day
)
SELECT ts, warehouse_id, forecast_orders_per_min,
       sum(forecast_orders_per_min) OVER (PARTITION BY warehouse_id ORDER BY ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_forecast
FROM f
