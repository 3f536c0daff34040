SELECT * FROM (VALUES
  ('stg_warehouses', 'staging', 5), ('stg_vehicles', 'staging', 5), ('stg_grid', 'staging', 4),
  ('stg_orders', 'staging', 9), ('stg_events', 'staging', 7),
  ('fct_events_active', 'mart', 12), ('fct_vehicle_trips', 'mart', 26), ('fct_orders', 'mart', 12),
  ('agg_kpis_warehouse', 'mart', 7), ('agg_kpis_vehicle', 'mart', 5), ('fct_forecast_minute', 'mart', 4)
) v(relation, layer, column_count)
