SELECT CAST(strftime(order_time, '%U') AS INTEGER) + CASE WHEN dayofweek(date_trunc('year', order_time)) = 0 THEN 0 ELSE 1 END AS week, count(*) AS pizzas FROM customer_orders GROUP BY 1 ORDER BY 1
