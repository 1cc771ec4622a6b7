SELECT order_id, 'no_trip' AS side, count(*) AS pizzas FROM customer_orders
WHERE order_id NOT IN (SELECT order_id FROM runner_orders) GROUP BY order_id
UNION ALL
SELECT DISTINCT order_id, 'no_lines', CAST(0 AS BIGINT) FROM runner_orders
WHERE order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)
