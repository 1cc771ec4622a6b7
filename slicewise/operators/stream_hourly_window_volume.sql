SELECT date_trunc('hour', order_time) AS window_start,
       date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS pizzas, count(DISTINCT order_id) AS orders
FROM customer_orders GROUP BY 1, 2
