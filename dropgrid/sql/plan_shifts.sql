WITH placed AS (
  SELECT DISTINCT order_id, created_at, warehouse_id, 4 * (abs(x - round(lon)::INT) + abs(y - round(lat)::INT)) AS away, ('0x' || md5(order_id::VARCHAR)[:8])::BIGINT AS h
  FROM delivery_orders JOIN warehouses ON warehouse_id = pickup_warehouse_id JOIN grid_cells ON cell_id = dropoff_cell_id
),
leaving AS (SELECT *, created_at + to_minutes(5 + (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 11) AS leaves FROM placed WHERE away > 0),
trips AS (SELECT warehouse_id, leaves, leaves + to_minutes(away) AS back FROM leaving),
moments AS (
  SELECT warehouse_id, leaves AS moment FROM trips
  UNION SELECT warehouse_id, unnest(generate_series(date_trunc('hour', leaves), back - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) FROM trips
),
busy AS (SELECT warehouse_id, moment, count(*) AS n FROM moments JOIN trips USING (warehouse_id) WHERE leaves <= moment AND moment < back GROUP BY ALL),
owned AS (SELECT w.warehouse_id, count(vehicle_id) AS vehicles FROM warehouses w LEFT JOIN vehicles USING (warehouse_id) GROUP BY ALL)
SELECT o.warehouse_id, hours.hour::INT AS hour, vehicles, coalesce(max(n), 0) AS needed, count(DISTINCT CASE WHEN n > vehicles THEN moment::DATE END) AS short_dates
FROM owned o CROSS JOIN range(24) hours(hour) LEFT JOIN busy b ON b.warehouse_id = o.warehouse_id AND hour(moment) = hours.hour
GROUP BY ALL
