SELECT dayname(order_time) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       count(*) AS pizzas, count(DISTINCT order_id) AS orders
FROM customer_orders GROUP BY 1, 2
