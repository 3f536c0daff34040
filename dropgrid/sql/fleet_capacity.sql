SELECT warehouse_id, count(*) AS vehicles, CAST(count(*) * max(capacity) AS BIGINT) AS nominal_capacity
FROM vehicles GROUP BY warehouse_id
