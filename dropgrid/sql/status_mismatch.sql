SELECT status, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(status)) = 'delivered' AND delivered_at IS NULL) AS delivered_without_time,
       count(*) FILTER (WHERE lower(trim(status)) <> 'delivered' AND delivered_at IS NOT NULL) AS time_without_delivered
FROM (SELECT DISTINCT * FROM delivery_orders)
GROUP BY 1
