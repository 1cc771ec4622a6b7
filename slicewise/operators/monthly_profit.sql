SELECT CAST(date_trunc('month', o.placed) AS DATE) AS month, CAST(sum(o.revenue) AS BIGINT) AS revenue,
       CAST(0.30 * sum(d.distance_km) AS DOUBLE) AS runner_pay,
       CAST(sum(o.revenue) - 0.30 * sum(d.distance_km) AS DOUBLE) AS profit
FROM order_lines o JOIN deliveries d ON d.order_id = o.order_id AND d.delivered GROUP BY 1
