SELECT CAST(l.order_time AS DATE) AS day, count(DISTINCT l.order_id) AS orders, count(*) AS pizzas,
       CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS revenue
FROM lines l JOIN deliveries d ON d.order_id = l.order_id AND d.delivered GROUP BY 1
