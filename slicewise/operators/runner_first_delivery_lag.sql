WITH f AS (
    SELECT runner_id, min(CAST(pickup_time AS DATE)) AS first_delivery FROM deliveries
    WHERE delivered AND pickup_time IS NOT NULL GROUP BY runner_id
)
SELECT r.runner_id, r.registration_date, f.first_delivery,
       CAST(date_diff('day', r.registration_date, f.first_delivery) AS INTEGER) AS lag_days
FROM runners r LEFT JOIN f ON f.runner_id = r.runner_id WHERE r.registration_date IS NOT NULL
