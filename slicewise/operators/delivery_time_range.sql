WITH g AS (
    SELECT date_diff('minute', date_trunc('minute', l.order_time), date_trunc('minute', d.pickup_time)) AS gap
    FROM deliveries d JOIN lines l ON l.order_id = d.order_id WHERE d.delivered
),
r AS (SELECT max(duration_min) - min(duration_min) AS dr FROM deliveries WHERE delivered)
SELECT CAST(max(gap) AS BIGINT) AS max_pickup_min, CAST(min(gap) AS BIGINT) AS min_pickup_min,
       CAST(max(gap) - min(gap) AS BIGINT) AS pickup_range_min, (SELECT CAST(dr AS BIGINT) FROM r) AS duration_range_min
FROM g
