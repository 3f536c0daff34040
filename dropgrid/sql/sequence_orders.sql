SELECT o.order_id, o.pickup_warehouse_id, o.created_at,
       CAST(round(w.lat) AS INTEGER) AS wh_lat, CAST(round(w.lon) AS INTEGER) AS wh_lon,
       row_number() OVER (PARTITION BY o.pickup_warehouse_id ORDER BY o.created_at, o.order_id) AS seq_in_wh
FROM (SELECT DISTINCT * FROM delivery_orders) o
JOIN warehouses w ON w.warehouse_id = o.pickup_warehouse_id
