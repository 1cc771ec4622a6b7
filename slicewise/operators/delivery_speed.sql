SELECT order_id, runner_id,
       CASE WHEN duration_min > 0 THEN CAST(sign(CAST(distance_km * 1000 AS BIGINT)) * ((200 * abs(CAST(CAST(distance_km * 1000 AS BIGINT) AS HUGEINT)) + abs(CAST(1000 * duration_min AS HUGEINT))) // (2 * abs(CAST(1000 * duration_min AS HUGEINT)))) AS DOUBLE) / 100 END AS km_per_min
FROM deliveries WHERE delivered
