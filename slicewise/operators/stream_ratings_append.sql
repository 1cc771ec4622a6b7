SELECT rating_id, customer_id, order_id, rating FROM stored
UNION ALL
SELECT (SELECT coalesce(max(rating_id), 0) FROM stored) + order_id + 1, customer_id, order_id, rating
FROM accepted
