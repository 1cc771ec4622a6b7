SELECT CAST(hour(o.placed) AS INTEGER) AS hour, count(*) AS orders,
       count(*) FILTER (WHERE NOT d.delivered) AS cancelled,
       100.0 * count(*) FILTER (WHERE NOT d.delivered) / count(*) AS cancelled_pct
FROM order_lines o JOIN deliveries d ON d.order_id = o.order_id GROUP BY 1
