SELECT o.order_id, o.customer_id, d.runner_id
FROM order_lines o JOIN deliveries d ON d.order_id = o.order_id AND d.delivered
WHERE o.order_id NOT IN (SELECT order_id FROM all_ratings)
