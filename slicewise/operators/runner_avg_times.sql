WITH g AS (
    SELECT d.runner_id, d.duration_min, date_diff('minute', date_trunc('minute', o.placed), date_trunc('minute', d.pickup_time)) AS gap
    FROM deliveries d LEFT JOIN order_lines o ON o.order_id = d.order_id
    WHERE d.delivered
)
SELECT runner_id, CAST(sum(duration_min) // count(duration_min) AS BIGINT) AS avg_duration_min,
       CAST(sign(sum(gap)) * ((200 * abs(CAST(sum(gap) AS HUGEINT)) + abs(CAST(count(gap) AS HUGEINT))) // (2 * abs(CAST(count(gap) AS HUGEINT)))) AS DOUBLE) / 100 AS avg_pickup_min
FROM g GROUP BY runner_id
