WITH c AS (
    SELECT b.*, d.delivered, s.order_id IS NOT NULL AS is_stored,
           b.order_key IS NOT NULL AND coalesce(b.rating BETWEEN 1 AND 5, false) AND coalesce(d.delivered, false)
               AND s.order_id IS NULL AS eligible
    FROM batch b
    LEFT JOIN deliveries d ON d.order_id = b.order_key
    LEFT JOIN (SELECT DISTINCT order_id FROM stored) s ON s.order_id = b.order_key
),
e AS (
    SELECT *, row_number() OVER (PARTITION BY order_key, eligible
                             ORDER BY rating DESC, customer_key NULLS LAST, raw_order_id,
                                      raw_customer_id NULLS FIRST) AS pick FROM c
)
SELECT raw_customer_id AS customer_id, raw_order_id AS order_id, rating,
       CASE WHEN order_key IS NULL THEN 'bad_order_id'
            WHEN NOT coalesce(rating BETWEEN 1 AND 5, false) THEN 'bad_rating'
            WHEN NOT coalesce(delivered, false) THEN 'not_delivered'
            WHEN is_stored THEN 'already_rated'
            ELSE 'duplicate' END AS reason
FROM e WHERE NOT (eligible AND pick = 1)
