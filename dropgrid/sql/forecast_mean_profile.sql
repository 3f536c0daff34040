WITH o AS (SELECT DISTINCT * FROM delivery_orders),
days AS (SELECT count(DISTINCT CAST(created_at AS DATE)) AS d FROM o),
prof AS (
  SELECT pickup_warehouse_id AS warehouse_id, CAST(hour(created_at) * 60 + minute(created_at) AS INTEGER) AS minute_of_day,
         CAST(count(*) AS DOUBLE) / (SELECT d FROM days) AS p
  FROM o GROUP BY 1, 2
),
f AS (
  SELECT s.ts, s.warehouse_id,
         CAST(0.7 * COALESCE(r.recent_rate_per_min, 0.0) + 0.3 * COALESCE(p.p, 0.0) AS DOUBLE) AS forecast_orders_per_min
  FROM (@minute_spine@) s
  LEFT JOIN (@recent_rate@) r ON r.warehouse_id = s.warehouse_id
  LEFT JOIN prof p ON p.warehouse_id = s.warehouse_id AND p.minute_of_day = s.minute_of_day
)
SELECT ts, warehouse_id, forecast_orders_per_min,
       sum(forecast_orders_per_min) OVER (PARTITION BY warehouse_id ORDER BY ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_forecast
FROM f
