WITH per AS (
    SELECT customer_id, order_id, count(*) AS pizzas, sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS revenue,
           min(order_time) AS first_order, max(order_time) AS last_order
    FROM lines GROUP BY customer_id, order_id
)
SELECT p.customer_id, count(*) AS orders, CAST(sum(p.pizzas) AS BIGINT) AS pizzas,
       count(*) FILTER (WHERE d.delivered) AS delivered_orders,
       CAST(coalesce(sum(p.revenue) FILTER (WHERE d.delivered), 0) AS BIGINT) AS revenue,
       min(p.first_order) AS first_order, max(p.last_order) AS last_order,
       (SELECT avg(r.rating) FROM all_ratings r WHERE r.order_id IN
           (SELECT q.order_id FROM per q WHERE q.customer_id = p.customer_id)) AS avg_rating
FROM per p LEFT JOIN deliveries d ON d.order_id = p.order_id GROUP BY p.customer_id
