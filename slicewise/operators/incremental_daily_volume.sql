WITH arrivals AS (
    SELECT CAST(l.order_time AS DATE) AS day, l.order_id,
           coalesce(r.received_at, l.order_time) >= TIMESTAMP '2021-12-31 00:00:00' AS is_new
    FROM lines l LEFT JOIN line_receipts r ON r.order_id = l.order_id
)
SELECT day, count(*) FILTER (NOT is_new) AS pizzas_before, count(*) AS pizzas_after,
       count(DISTINCT order_id) FILTER (NOT is_new) AS orders_before, count(DISTINCT order_id) AS orders_after
FROM arrivals GROUP BY day HAVING bool_or(is_new)
