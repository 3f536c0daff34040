WITH o AS (SELECT DISTINCT * FROM delivery_orders),
b AS (
  SELECT pickup_warehouse_id AS warehouse_id, date_trunc('minute', created_at) AS ts_min, count(*) AS n
  FROM o GROUP BY 1, 2
),
rec AS (
  SELECT c.tick_id, b.warehouse_id, CAST(sum(b.n) AS DOUBLE) / count(*) AS r
  FROM clock_ticks c JOIN b ON b.ts_min >= c.as_of - INTERVAL 120 MINUTE AND b.ts_min < c.as_of
  GROUP BY 1, 2
),
sp AS (
  SELECT c.tick_id, c.as_of, w.warehouse_id, c.as_of + to_minutes(k.k) AS ts
  FROM clock_ticks c, warehouses w, range(1, 61) k(k)
),
f AS (
  SELECT sp.tick_id, sp.as_of, sp.ts, sp.warehouse_id,
         CAST(0.7 * COALESCE(rec.r, 0.0) + 0.3 * COALESCE(p.base_rate_per_min, 0.0) AS DOUBLE) AS fc
  FROM sp
  LEFT JOIN rec ON rec.tick_id = sp.tick_id AND rec.warehouse_id = sp.warehouse_id
  LEFT JOIN (@minute_profile@) p
    ON p.warehouse_id = sp.warehouse_id AND p.minute_of_day = hour(sp.ts) * 60 + minute(sp.ts)
)
SELECT tick_id, ts, warehouse_id, fc AS forecast_orders_per_min,
       sum(fc) OVER (PARTITION BY tick_id, warehouse_id ORDER BY ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_forecast
FROM f
