SELECT runner_id, CAST(pickup_time AS DATE) - CAST(dayofweek(pickup_time) AS INTEGER) AS week_start,
       count(*) AS deliveries, CAST(sum(distance_km) AS DECIMAL(20,3)) AS km
FROM deliveries WHERE delivered AND pickup_time IS NOT NULL GROUP BY 1, 2
