SELECT count(DISTINCT order_id) AS orders FROM customer_orders
