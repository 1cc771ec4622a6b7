WITH c AS (
    SELECT l.customer_id, CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS revenue
    FROM lines l JOIN deliveries d ON d.order_id = l.order_id AND d.delivered GROUP BY l.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue
FROM c ORDER BY revenue DESC, customer_id LIMIT 10
