SELECT o.customer_id, o.order_id, d.runner_id, r.rating, o.placed AS order_time, d.pickup_time,
       date_diff('minute', date_trunc('minute', o.placed), date_trunc('minute', d.pickup_time)) AS pickup_min, d.duration_min, d.distance_km,
       CASE WHEN d.duration_min > 0 THEN CAST(sign(CAST(d.distance_km * 60000 AS BIGINT)) * ((200 * abs(CAST(CAST(d.distance_km * 60000 AS BIGINT) AS HUGEINT)) + abs(CAST(1000 * d.duration_min AS HUGEINT))) // (2 * abs(CAST(1000 * d.duration_min AS HUGEINT)))) AS DOUBLE) / 100 END AS km_per_hour,
       o.pizzas
FROM order_lines o JOIN all_ratings r ON r.order_id = o.order_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
