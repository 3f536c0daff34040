SELECT order_id,
       CAST(5 + (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 11 AS INTEGER) AS prep_min
FROM (SELECT DISTINCT order_id, ('0x' || substr(md5(CAST(order_id AS VARCHAR)), 1, 8))::BIGINT AS h
      FROM delivery_orders)
