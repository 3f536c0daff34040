SELECT event_id, event_type, severity, starts_at, ends_at, affected_warehouse_id, affected_cells,
       TIMESTAMP '2025-01-01 09:00:00' AS as_of,
       (starts_at <= TIMESTAMP '2025-01-01 09:00:00' AND TIMESTAMP '2025-01-01 09:00:00' <= ends_at) AS is_active,
       CAST(CASE WHEN event_type = 'weather_slowdown' THEN
              CASE severity WHEN 'low' THEN 1.10 WHEN 'medium' THEN 1.25 WHEN 'high' THEN 1.40 ELSE 1.00 END
            ELSE 1.00 END AS DECIMAL(18,2)) AS weather_multiplier,
       CASE WHEN event_type = 'route_closed' THEN
              CASE severity WHEN 'low' THEN 10 WHEN 'medium' THEN 20 WHEN 'high' THEN 30 ELSE 0 END
            ELSE 0 END AS route_penalty_min,
       CASE WHEN event_type = 'depot_down' THEN
              CASE severity WHEN 'low' THEN 10 WHEN 'medium' THEN 20 WHEN 'high' THEN 40 END
            ELSE 0 END AS depot_prep_penalty_min
FROM (@staged_events@)
