WITH o AS (SELECT DISTINCT * FROM delivery_orders),
s AS (
  SELECT pickup_warehouse_id AS warehouse_id, CAST(created_at AS DATE) AS day, count(*) AS orders,
         count(*) FILTER (WHERE delivered_at IS NOT NULL) AS delivered,
         count(*) FILTER (WHERE delivered_at <= promised_at) AS on_time,
         count(*) FILTER (WHERE delivered_at > promised_at) AS late,
         sum(CASE WHEN delivered_at > promised_at THEN date_sub('minute', promised_at, delivered_at) END) AS late_sum,
         count(*) FILTER (WHERE delivered_at < created_at) AS before_creation
  FROM o GROUP BY 1, 2
)
SELECT warehouse_id, day, orders, delivered, on_time,
       CASE WHEN delivered = 0 THEN NULL ELSE
         CAST(CAST((2 * on_time * 10000 + delivered) // (2 * delivered) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS on_time_rate,
       CASE WHEN late = 0 THEN NULL ELSE
         CAST(CAST(sign(late_sum) * ((2 * abs(late_sum) * 100 + late) // (2 * late)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END
         AS late_minutes_avg,
       before_creation
FROM s
