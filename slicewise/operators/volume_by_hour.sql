SELECT CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS pizzas FROM customer_orders GROUP BY 1 ORDER BY 1
