SELECT l.customer_id, n.pizza_name, count(*) AS pizzas
FROM lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id
GROUP BY l.customer_id, n.pizza_name ORDER BY n.pizza_name
