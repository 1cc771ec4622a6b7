WITH o AS (
    SELECT o.revenue, d.distance_km FROM order_lines o JOIN deliveries d ON d.order_id = o.order_id AND d.delivered
)
SELECT CAST(sum(revenue) AS BIGINT) AS revenue, CAST(0.30 * sum(distance_km) AS DOUBLE) AS runner_pay,
       CAST(sum(revenue) - 0.30 * sum(distance_km) AS DOUBLE) AS profit
FROM o
