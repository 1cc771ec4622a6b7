WITH received AS (SELECT order_id, min(received_at) AS received_at FROM trip_receipts GROUP BY 1)
SELECT runner_id, CAST(date_trunc('month', received_at) AS DATE) AS pay_month, count(*) AS trips,
       count(*) FILTER (date_trunc('month', pickup_time) < date_trunc('month', received_at)) AS late_trips,
       coalesce(sum(distance_km), 0) AS km, coalesce(sum(distance_km), 0) * 0.3 AS pay
FROM deliveries JOIN received USING (order_id)
WHERE delivered AND runner_id IS NOT NULL GROUP BY 1, 2
