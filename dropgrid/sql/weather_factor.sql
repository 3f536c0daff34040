SELECT o.order_id, o.pickup_warehouse_id,
       CAST(greatest(1.00, COALESCE((SELECT max(a.weather_multiplier) FROM (@active_impacts@) a
                 WHERE a.event_type = 'weather_slowdown'
                   AND (a.affected_warehouse_id IS NULL OR a.affected_warehouse_id = o.pickup_warehouse_id)), 1.00))
            AS DECIMAL(18,2)) AS weather_mult
FROM (SELECT DISTINCT * FROM delivery_orders) o
