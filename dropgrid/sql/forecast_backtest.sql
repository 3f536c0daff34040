WITH fh AS (@forecast_history@),
act AS (
  SELECT c.tick_id, o.pickup_warehouse_id AS warehouse_id, count(*) AS a
  FROM clock_ticks c JOIN (SELECT DISTINCT * FROM delivery_orders) o
    ON o.created_at >= c.as_of + INTERVAL 1 MINUTE AND o.created_at < c.as_of + INTERVAL 61 MINUTE
  GROUP BY 1, 2
)
SELECT c.tick_id, c.as_of, fh.warehouse_id, fh.cum_forecast AS forecast_60, COALESCE(act.a, 0) AS actual_60,
       abs(fh.cum_forecast - COALESCE(act.a, 0)) AS abs_error
FROM clock_ticks c
JOIN fh ON fh.tick_id = c.tick_id AND fh.ts = c.as_of + INTERVAL 60 MINUTE
LEFT JOIN act ON act.tick_id = c.tick_id AND act.warehouse_id = fh.warehouse_id
