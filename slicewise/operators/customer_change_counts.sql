SELECT l.customer_id,
       count(*) FILTER (WHERE len(exclusion_ids) > 0 OR len(extra_ids) > 0) AS changed,
       count(*) FILTER (WHERE len(exclusion_ids) = 0 AND len(extra_ids) = 0) AS unchanged
FROM lines l JOIN deliveries d ON d.order_id = l.order_id AND d.delivered
GROUP BY l.customer_id
