WITH o AS (SELECT DISTINCT * FROM delivery_orders),
ticks AS (SELECT tick_id, as_of FROM clock_ticks WHERE label = 'hourly'),
b AS (
  SELECT pickup_warehouse_id AS warehouse_id, date_trunc('minute', created_at) AS ts_min, count(*) AS n
  FROM o GROUP BY 1, 2
),
rec AS (
  SELECT c.tick_id, b.warehouse_id, CAST(sum(b.n) AS DOUBLE) / count(*) AS r
  FROM ticks c JOIN b ON b.ts_min >= c.as_of - INTERVAL 120 MINUTE AND b.ts_min < c.as_of
  GROUP BY 1, 2
),
sp AS (
  SELECT c.tick_id, w.warehouse_id, c.as_of + to_minutes(k.k) AS ts
  FROM ticks c, warehouses w, range(1, 61) k(k)
),
ac AS (
  SELECT sp.tick_id, sp.warehouse_id, sp.ts, count(*) AS a
  FROM sp JOIN o ON o.pickup_warehouse_id = sp.warehouse_id
   AND o.created_at >= sp.ts AND o.created_at < sp.ts + INTERVAL 1 MINUTE
  GROUP BY 1, 2, 3
),
rows AS (
  SELECT sp.warehouse_id, COALESCE(rec.r, 0.0) AS r, COALESCE(p.base_rate_per_min, 0.0) AS p,
         CAST(COALESCE(ac.a, 0) AS DOUBLE) AS a
  FROM sp
  LEFT JOIN rec ON rec.tick_id = sp.tick_id AND rec.warehouse_id = sp.warehouse_id
  LEFT JOIN (@minute_profile@) p ON p.warehouse_id = sp.warehouse_id AND p.minute_of_day = hour(sp.ts) * 60 + minute(sp.ts)
  LEFT JOIN ac ON ac.tick_id = sp.tick_id AND ac.warehouse_id = sp.warehouse_id AND ac.ts = sp.ts
),
s AS (
  SELECT warehouse_id, al.k / 10.0 AS alpha, sum(power((al.k / 10.0) * r + (1 - al.k / 10.0) * p - a, 2)) AS sse
  FROM rows, range(0, 11) al(k) GROUP BY 1, 2
)
SELECT warehouse_id, alpha, sse
FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY sse, alpha) AS rn FROM s)
WHERE rn = 1
