SELECT CAST(date_trunc('month', l.order_time) AS DATE) AS month, n.pizza_name,
       count(*) AS pizzas, CAST(sum(CASE WHEN l.pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS revenue
FROM lines l JOIN deliveries d ON d.order_id = l.order_id AND d.delivered
JOIN pizza_names n ON n.pizza_id = l.pizza_id
GROUP BY 1, 2
