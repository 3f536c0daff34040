SELECT o.order_id, o.pickup_warehouse_id,
       COALESCE((SELECT max(a.depot_prep_penalty_min) FROM (@active_impacts@) a
                 WHERE a.event_type = 'depot_down' AND a.affected_warehouse_id = o.pickup_warehouse_id), 0)
         AS depot_prep_penalty_min
FROM (SELECT DISTINCT * FROM delivery_orders) o
