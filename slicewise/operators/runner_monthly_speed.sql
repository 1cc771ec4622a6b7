SELECT runner_id, CAST(date_trunc('month', pickup_time) AS DATE) AS month, count(*) AS orders,
       avg(CAST(distance_km AS DOUBLE) * 60 / duration_min) AS avg_km_per_hour
FROM deliveries WHERE delivered AND pickup_time IS NOT NULL AND distance_km IS NOT NULL AND duration_min > 0
GROUP BY 1, 2
