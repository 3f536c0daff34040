SELECT warehouse_id, count(*) AS buckets, CAST(sum(orders_min) AS BIGINT) AS orders,
       CAST(sum(orders_min) AS DOUBLE) / count(*) AS recent_rate_per_min
FROM (@orders_per_minute@)
WHERE ts_min >= TIMESTAMP '2025-01-01 09:00:00' - INTERVAL 120 MINUTE AND ts_min < TIMESTAMP '2025-01-01 09:00:00'
GROUP BY 1
