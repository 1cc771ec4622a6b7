SELECT n.pizza_name, count(*) AS ordered,
       count(*) FILTER (WHERE coalesce(d.delivered, false)) AS delivered
FROM lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id
LEFT JOIN deliveries d ON d.order_id = l.order_id
GROUP BY n.pizza_name
