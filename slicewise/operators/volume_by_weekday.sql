SELECT dayname(order_time) AS weekday, count(*) AS pizzas FROM customer_orders GROUP BY 1
