SELECT count(*) AS ordered, count(*) FILTER (WHERE coalesce(d.delivered, false)) AS delivered
FROM lines l LEFT JOIN deliveries d ON d.order_id = l.order_id
WHERE len(exclusion_ids) > 0 AND len(extra_ids) > 0
