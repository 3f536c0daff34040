SELECT order_id, created_at,
       CASE WHEN hour(created_at) BETWEEN 8 AND 9 THEN 5
            WHEN hour(created_at) BETWEEN 16 AND 17 THEN 4
            WHEN hour(created_at) BETWEEN 10 AND 15 THEN 2
            ELSE 1 END AS band_weight
FROM (SELECT DISTINCT * FROM delivery_orders)
