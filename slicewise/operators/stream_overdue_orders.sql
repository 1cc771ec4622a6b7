WITH placed AS (SELECT order_id, min(order_time) AS placed_at FROM lines GROUP BY 1),
reported AS (SELECT order_id, min(received_at) AS reported_at FROM trip_receipts GROUP BY 1)
SELECT order_id, placed_at, reported_at
FROM placed LEFT JOIN reported USING (order_id)
WHERE placed_at + INTERVAL 60 MINUTE <= greatest((SELECT max(order_time) FROM lines), (SELECT max(received_at) FROM trip_receipts))
  AND (reported_at IS NULL OR reported_at > placed_at + INTERVAL 60 MINUTE)
