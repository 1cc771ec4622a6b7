SELECT d.runner_id, count(*) AS rated_orders, avg(r.rating) AS avg_rating
FROM all_ratings r JOIN deliveries d ON d.order_id = r.order_id GROUP BY d.runner_id
