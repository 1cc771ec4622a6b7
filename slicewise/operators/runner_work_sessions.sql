WITH trips AS (
    SELECT runner_id, pickup_time, distance_km, order_id,
           pickup_time + to_minutes(coalesce(duration_min, 0)) AS ended,
           CASE WHEN pickup_time > lag(pickup_time) OVER w + INTERVAL 240 MINUTE THEN 1 ELSE 0 END AS after_break
    FROM deliveries WHERE delivered AND runner_id IS NOT NULL AND pickup_time IS NOT NULL
    WINDOW w AS (PARTITION BY runner_id ORDER BY pickup_time, order_id)
),
numbered AS (
    SELECT *, sum(after_break) OVER (PARTITION BY runner_id ORDER BY pickup_time, order_id) AS session FROM trips
)
SELECT runner_id, min(pickup_time) AS started_at, max(ended) AS ended_at, count(*) AS trips,
       sum(distance_km) AS km
FROM numbered GROUP BY runner_id, session
