WITH t AS (
    SELECT runner_id, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered,
           sum(distance_km) FILTER (WHERE delivered) AS km
    FROM deliveries GROUP BY runner_id
),
rev AS (
    SELECT d.runner_id, sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS revenue
    FROM lines l JOIN deliveries d ON d.order_id = l.order_id AND d.delivered GROUP BY d.runner_id
),
rat AS (
    SELECT d.runner_id, avg(r.rating) AS avg_rating
    FROM all_ratings r JOIN deliveries d ON d.order_id = r.order_id GROUP BY d.runner_id
),
ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM deliveries)
SELECT ids.runner_id, rn.registration_date, coalesce(t.orders, 0) AS orders, coalesce(t.delivered, 0) AS delivered,
       CASE WHEN coalesce(t.orders, 0) > 0 THEN CAST(100 * t.delivered // t.orders AS BIGINT) END AS success_pct,
       CAST(coalesce(t.km, 0) AS DECIMAL(20,3)) AS total_km,
       CAST(coalesce(rev.revenue, 0) AS BIGINT) AS revenue,
       CAST(0.30 * coalesce(t.km, 0) AS DOUBLE) AS pay,
       rat.avg_rating
FROM ids LEFT JOIN runners rn ON rn.runner_id = ids.runner_id
LEFT JOIN t ON t.runner_id IS NOT DISTINCT FROM ids.runner_id
LEFT JOIN rev ON rev.runner_id IS NOT DISTINCT FROM ids.runner_id
LEFT JOIN rat ON rat.runner_id IS NOT DISTINCT FROM ids.runner_id
