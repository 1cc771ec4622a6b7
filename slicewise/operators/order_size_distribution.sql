SELECT o.pizzas, count(*) AS orders, count(*) FILTER (WHERE d.delivered) AS delivered_orders
FROM order_lines o LEFT JOIN deliveries d ON d.order_id = o.order_id GROUP BY o.pizzas
