WITH trips AS (
    SELECT runner_id, pickup_time, pickup_time + to_minutes(duration_min) AS ended,
           date_trunc('hour', pickup_time) AS hour_start
    FROM deliveries
    WHERE delivered AND runner_id IS NOT NULL AND pickup_time IS NOT NULL AND duration_min > 0
),
hours AS (SELECT runner_id, hour_start, count(*) AS trips FROM trips GROUP BY ALL),
moments AS (
    SELECT runner_id, hour_start, pickup_time AS at FROM trips
    UNION SELECT runner_id, hour_start, hour_start FROM hours
),
levels AS (
    SELECT m.runner_id, m.hour_start, m.at, count(*) AS in_flight
    FROM moments m JOIN trips t ON t.runner_id = m.runner_id AND t.pickup_time <= m.at AND t.ended > m.at
    GROUP BY ALL
)
SELECT h.runner_id, h.hour_start, h.trips, max(l.in_flight) AS max_in_flight
FROM hours h JOIN levels l ON l.runner_id = h.runner_id AND l.hour_start = h.hour_start
GROUP BY ALL
