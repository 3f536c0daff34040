SELECT ts, warehouse_id, forecast_orders_per_min,
       sum(forecast_orders_per_min) OVER (PARTITION BY warehouse_id ORDER BY ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_forecast
FROM (@blend_forecast@)
