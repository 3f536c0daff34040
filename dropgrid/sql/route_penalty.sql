SELECT o.order_id, o.dropoff_cell_id,
       COALESCE((SELECT max(a.route_penalty_min) FROM (@active_impacts@) a
                 WHERE a.event_type = 'route_closed' AND list_contains(a.affected_cells, o.dropoff_cell_id)), 0)
         AS route_penalty_min
FROM (SELECT DISTINCT * FROM delivery_orders) o
