SELECT TIMESTAMP '2025-01-01 09:00:00' + to_minutes(r.k) AS ts, w.warehouse_id,
       CAST(hour(TIMESTAMP '2025-01-01 09:00:00' + to_minutes(r.k)) * 60
            + minute(TIMESTAMP '2025-01-01 09:00:00' + to_minutes(r.k)) AS INTEGER) AS minute_of_day
FROM warehouses w, range(1, 61) r(k)
