WITH placed AS (
    SELECT customer_id, order_id, min(order_time) AS placed FROM lines GROUP BY ALL
),
waits AS (
    SELECT placed, lead(placed) OVER (PARTITION BY customer_id ORDER BY placed) AS next FROM placed
),
lengths AS (
    SELECT (epoch_us(coalesce(next, (SELECT max(placed) FROM placed))) - epoch_us(placed)) // 86400000000 AS day,
           next IS NOT NULL AS ended
    FROM waits
),
days AS (
    SELECT day, sum(count(*)) OVER (ORDER BY day DESC) AS at_risk, count(*) FILTER (ended) AS returned
    FROM lengths GROUP BY day
)
SELECT day, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY day) AS still_waiting
FROM days WHERE returned > 0
