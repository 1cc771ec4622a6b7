WITH counts AS (
    SELECT date_trunc('hour', order_time) AS hour, count(DISTINCT order_id) AS orders FROM lines GROUP BY 1
),
hours AS (
    SELECT h.hour, coalesce(orders, 0) AS orders
    FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts) h
    LEFT JOIN counts USING (hour)
),
earlier AS (
    SELECT a.hour, a.orders, b.orders AS before
    FROM hours a, generate_series(1, 12) w(k), hours b WHERE b.hour = a.hour - k * INTERVAL 7 DAY
),
usual AS (
    SELECT hour, any_value(orders) AS orders, median(before) AS usual, list(before) AS befores
    FROM earlier GROUP BY hour HAVING count(*) = 12
)
SELECT hour, orders, usual, list_aggregate(list_transform(befores, lambda b: abs(b - usual)), 'median') AS spread,
       abs(orders - usual) > 6 * greatest(spread, 1) AS unusual
FROM usual
