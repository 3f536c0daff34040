SELECT * FROM delivery_orders WHERE dropoff_cell_id IS NULL
