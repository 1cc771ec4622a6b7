SELECT customer_id,
       (SELECT count(*) FROM customer_orders o WHERE o.customer_id = r.customer_id) AS order_lines,
       (SELECT count(*) FROM batch b WHERE b.customer_key = r.customer_id) AS new_ratings,
       (SELECT count(*) FROM stored s WHERE s.customer_id = r.customer_id) AS old_ratings
FROM (SELECT DISTINCT customer_id FROM erasure_requests) r
