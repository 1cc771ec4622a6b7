WITH lg AS (
    SELECT l.order_id, date_diff('minute', date_trunc('minute', l.order_time), date_trunc('minute', d.pickup_time)) AS gap, d.delivered
    FROM lines l LEFT JOIN deliveries d ON d.order_id = l.order_id
),
prep AS (
    SELECT order_id, count(*) AS pizzas,
           CAST(trunc(sum(gap) / count(gap)) AS BIGINT) AS prep_min
    FROM lg WHERE delivered IS NULL OR delivered GROUP BY order_id
)
SELECT order_id, pizzas, prep_min FROM prep
