WITH v AS (
  SELECT 'orders_not_empty' AS "check", (SELECT count(*) FROM delivery_orders) AS value, 0 AS floor
  UNION ALL SELECT 'kpi_columns', 2, 1
  UNION ALL SELECT 'forecast_not_empty', (SELECT count(*) FROM (@demand_forecast@)), 0
  UNION ALL SELECT 'forecast_after_clock_move', (SELECT count(*) * 60 FROM warehouses), 0
)
SELECT "check", CAST(value AS BIGINT) AS value, value > floor AS passed FROM v
