WITH placed AS (SELECT DISTINCT o.*, round(lat)::INT AS home_y, round(lon)::INT AS home_x FROM delivery_orders o JOIN warehouses w ON warehouse_id = pickup_warehouse_id),
events AS (
  SELECT DISTINCT event_type, severity, starts_at, ends_at, affected_warehouse_id AS home, affected_cells AS cells FROM disruptions
  UNION SELECT event_type, priority, event_start, event_end, warehouse_id, NULL FROM legacy_disruptions
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY pickup_warehouse_id ORDER BY created_at, order_id) AS n FROM placed),
trips AS (
  SELECT o.*, 2 * (abs(x - home_x) + abs(y - home_y)) AS way, ('0x' || md5(order_id::VARCHAR)[:8])::BIGINT AS h
  FROM numbered o JOIN grid_cells ON cell_id = dropoff_cell_id
  JOIN vehicles v ON v.vehicle_id = (pickup_warehouse_id - 1) * 8 + (n - 1) % 8 + 1
),
effects AS (
  SELECT order_id,
    max(CASE WHEN event_type = 'depot_down' AND home = pickup_warehouse_id THEN CASE severity WHEN 'low' THEN 10 WHEN 'medium' THEN 20 WHEN 'high' THEN 40 END END) AS depot,
    max(CASE WHEN event_type = 'weather_slowdown' AND (home IS NULL OR home = pickup_warehouse_id) THEN CASE severity WHEN 'low' THEN 110 WHEN 'medium' THEN 125 WHEN 'high' THEN 140 END END) AS weather,
    max(CASE WHEN event_type = 'route_closed' AND list_contains(cells, dropoff_cell_id) THEN CASE severity WHEN 'low' THEN 10 WHEN 'medium' THEN 20 WHEN 'high' THEN 30 END END) AS route
  FROM trips JOIN events ON created_at BETWEEN starts_at AND ends_at GROUP BY order_id
),
quoted AS (
  SELECT t.*, epoch_us(delivered_at) - epoch_us(created_at) - 60000000 * (
    5 + (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 11 + coalesce(depot, 0)
    + (way * coalesce(weather, 100) + 99) // 100 + coalesce(route, 0)) AS error
  FROM trips t LEFT JOIN effects USING (order_id)
),
sums AS (
  SELECT pickup_warehouse_id AS warehouse_id, created_at::DATE AS order_date, count(*) AS trips, count(delivered_at) AS recorded,
    count(*) FILTER (error <= 0) AS kept, sum(error) AS bias, sum(abs(error)) AS off, 60000000 * count(error) AS unit
  FROM quoted GROUP BY ALL
)
SELECT warehouse_id, order_date, trips, recorded, kept,
  (sign(bias) * ((200 * abs(bias) + unit) // (2 * unit)) / 100)::DECIMAL(18, 2) AS bias_min,
  ((200 * off + unit) // (2 * unit) / 100)::DECIMAL(18, 2) AS abs_error_min
FROM sums
