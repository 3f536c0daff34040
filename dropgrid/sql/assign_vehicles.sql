SELECT order_id, pickup_warehouse_id, seq_in_wh,
       (seq_in_wh - 1) % 8 + 1 AS vehicle_index,
       (pickup_warehouse_id - 1) * 8 + (seq_in_wh - 1) % 8 + 1 AS vehicle_id
FROM (@sequence_orders@)
