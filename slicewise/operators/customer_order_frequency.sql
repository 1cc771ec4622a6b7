SELECT orders, count(*) AS customers FROM (
    SELECT customer_id, count(DISTINCT order_id) AS orders FROM customer_orders GROUP BY customer_id
) GROUP BY orders
