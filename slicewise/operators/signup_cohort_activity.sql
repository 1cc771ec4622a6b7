WITH per AS (
    SELECT runner_id, count(*) AS n FROM deliveries WHERE delivered GROUP BY runner_id
)
SELECT r.registration_date - CAST(((date_diff('day', DATE '2021-01-01', r.registration_date) % 7) + 7) % 7 AS INTEGER) AS week_start, count(*) AS runners,
       count(per.n) AS active_runners, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS delivered_orders
FROM runners r LEFT JOIN per ON per.runner_id = r.runner_id
WHERE r.registration_date IS NOT NULL GROUP BY 1
