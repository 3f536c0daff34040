SELECT warehouse_id, name, CAST(round(lat) AS INTEGER) AS lat, CAST(round(lon) AS INTEGER) AS lon, status
FROM warehouses
