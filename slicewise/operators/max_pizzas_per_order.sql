SELECT max(o.pizzas) AS max_ordered, max(o.pizzas) FILTER (WHERE d.delivered) AS max_delivered
FROM order_lines o LEFT JOIN deliveries d ON d.order_id = o.order_id
