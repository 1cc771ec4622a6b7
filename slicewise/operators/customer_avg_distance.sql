WITH per AS (
    SELECT order_id, customer_id, count(*) AS n FROM lines GROUP BY order_id, customer_id
),
j AS (
    SELECT p.customer_id, coalesce(p.n, 1) AS w, CAST(d.distance_km * 1000 AS BIGINT) AS m
    FROM deliveries d LEFT JOIN per p ON p.order_id = d.order_id WHERE d.delivered
)
SELECT customer_id,
       CAST(sign(sum(m * w)) * ((200 * abs(CAST(sum(m * w) AS HUGEINT)) + abs(CAST(1000 * sum(w) FILTER (WHERE m IS NOT NULL) AS HUGEINT))) // (2 * abs(CAST(1000 * sum(w) FILTER (WHERE m IS NOT NULL) AS HUGEINT)))) AS DOUBLE) / 100 AS avg_km_per_pizza,
       CAST(sign(sum(m)) * ((200 * abs(CAST(sum(m) AS HUGEINT)) + abs(CAST(1000 * count(m) AS HUGEINT))) // (2 * abs(CAST(1000 * count(m) AS HUGEINT)))) AS DOUBLE) / 100 AS avg_km_per_order
FROM j GROUP BY customer_id
