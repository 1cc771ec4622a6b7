SELECT * FROM deliveries WHERE order_id = 4
