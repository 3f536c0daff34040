WITH placed AS (
  SELECT DISTINCT order_id, created_at, pickup_warehouse_id AS home, x, y
  FROM delivery_orders JOIN warehouses ON warehouse_id = pickup_warehouse_id JOIN grid_cells ON cell_id = dropoff_cell_id
),
events AS (
  SELECT event_type, severity, starts_at, ends_at, affected_warehouse_id AS site FROM disruptions
  UNION SELECT event_type, priority, event_start, event_end, warehouse_id FROM legacy_disruptions
),
effects AS (
  SELECT order_id, site,
    max(CASE WHEN event_type = 'depot_down' THEN CASE severity WHEN 'low' THEN 10 WHEN 'medium' THEN 20 WHEN 'high' THEN 40 END END) AS outage,
    max(CASE WHEN event_type = 'weather_slowdown' THEN CASE severity WHEN 'low' THEN 110 WHEN 'medium' THEN 125 WHEN 'high' THEN 140 END END) AS weather
  FROM placed JOIN events ON created_at BETWEEN starts_at AND ends_at GROUP BY ALL
),
ways AS (
  SELECT p.order_id, home, warehouse_id,
    coalesce(e.outage, 0) + (2 * (abs(x - round(lon)::INT) + abs(y - round(lat)::INT)) * greatest(100, coalesce(e.weather, 100), coalesce(g.weather, 100)) + 99) // 100 AS way
  FROM placed p CROSS JOIN warehouses
  LEFT JOIN effects e ON e.order_id = p.order_id AND e.site = warehouse_id LEFT JOIN effects g ON g.order_id = p.order_id AND g.site IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY way, warehouse_id <> home, warehouse_id) AS place,
    max(CASE WHEN warehouse_id = home THEN way END) OVER (PARTITION BY order_id) AS own
  FROM ways
)
SELECT home AS warehouse_id, warehouse_id AS best_warehouse_id, count(*) AS orders, sum(own - way)::BIGINT AS saved_min FROM ranked WHERE place = 1 GROUP BY ALL
