WITH orders AS (
    SELECT l.order_id, l.order_time, r.received_at
    FROM (SELECT order_id, min(order_time) AS order_time FROM lines GROUP BY order_id) l
    JOIN line_receipts r ON r.order_id = l.order_id
    WHERE l.order_time IS NOT NULL AND r.received_at IS NOT NULL
)
SELECT a.order_id, a.order_time, a.received_at,
       date_diff('second', a.order_time, a.received_at) AS delay_s,
       date_diff('second', min(b.received_at), a.received_at) AS behind_s
FROM orders a JOIN orders b ON b.order_time > a.order_time AND b.received_at < a.received_at
GROUP BY a.order_id, a.order_time, a.received_at
