SELECT * FROM (@orders_per_minute@)
