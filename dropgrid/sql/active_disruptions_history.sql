SELECT c.tick_id, c.as_of, e.event_type, count(*) AS active_events
FROM clock_ticks c JOIN (@staged_events@) e ON e.starts_at <= c.as_of AND c.as_of <= e.ends_at
GROUP BY 1, 2, 3
