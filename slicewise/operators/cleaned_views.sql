-- Cleaned relations shared by the DuckDB versions of the reports.
WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           coalesce(list_filter(list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda p: trim(p, ' ' || chr(9))), lambda p: regexp_full_match(p, '[0-9]+')), lambda p: TRY_CAST(p AS BIGINT)), lambda i: i IS NOT NULL), []::BIGINT[]) AS exclusion_ids,
           coalesce(list_filter(list_transform(list_filter(list_transform(string_split(extras, ','), lambda p: trim(p, ' ' || chr(9))), lambda p: regexp_full_match(p, '[0-9]+')), lambda p: TRY_CAST(p AS BIGINT)), lambda i: i IS NOT NULL), []::BIGINT[]) AS extra_ids,
           order_time
    FROM customer_orders
),
deliveries AS (
    SELECT order_id, runner_id,
           CASE WHEN regexp_full_match(trim(pickup_time, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(replace(trim(pickup_time, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 'T', ' ') AS TIMESTAMP) END AS pickup_time,
           CASE WHEN regexp_full_match(lower(CASE WHEN distance IS NULL OR lower(trim(distance, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'null') THEN NULL ELSE trim(distance, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END), '[0-9]+([.][0-9]+)? *(km)?')
                THEN TRY_CAST(regexp_extract(lower(CASE WHEN distance IS NULL OR lower(trim(distance, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'null') THEN NULL ELSE trim(distance, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END), '^[0-9]+([.][0-9]+)?') AS DECIMAL(10,3)) END AS distance_km,
           CASE WHEN regexp_full_match(lower(CASE WHEN duration IS NULL OR lower(trim(duration, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'null') THEN NULL ELSE trim(duration, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END), '[0-9]+ *(min|mins|minute|minutes)?')
                THEN TRY_CAST(regexp_extract(lower(CASE WHEN duration IS NULL OR lower(trim(duration, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'null') THEN NULL ELSE trim(duration, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END), '^[0-9]+') AS INTEGER) END AS duration_min,
           CASE WHEN cancellation IS NULL OR lower(trim(cancellation, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'null') THEN NULL ELSE trim(cancellation, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS cancellation,
           (CASE WHEN cancellation IS NULL OR lower(trim(cancellation, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'null') THEN NULL ELSE trim(cancellation, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END) IS NULL AS delivered
    FROM (SELECT DISTINCT * FROM runner_orders)
),
recipes AS (
    SELECT pizza_id, coalesce(list_filter(list_transform(list_filter(list_transform(string_split(toppings, ','), lambda p: trim(p, ' ' || chr(9))), lambda p: regexp_full_match(p, '[0-9]+')), lambda p: TRY_CAST(p AS BIGINT)), lambda i: i IS NOT NULL), []::BIGINT[]) AS topping_ids FROM pizza_recipes
),
order_lines AS (
    SELECT order_id, count(*) AS pizzas, min(order_time) AS placed, min(customer_id) AS customer_id,
           sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS revenue,
           min(order_time) AS first_time, max(order_time) AS last_time
    FROM lines GROUP BY order_id
),
batch AS (
    SELECT customer_id AS raw_customer_id, order_id AS raw_order_id, rating,
           CASE WHEN regexp_full_match(trim(order_id, ' ' || chr(9)), '[0-9]+')
                THEN TRY_CAST(trim(order_id, ' ' || chr(9)) AS BIGINT) END AS order_key,
           CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9)), '[0-9]+')
                THEN TRY_CAST(trim(customer_id, ' ' || chr(9)) AS BIGINT) END AS customer_key
    FROM customerratings
),
stored AS (
    SELECT rating_id, CAST(customer_id AS BIGINT) AS customer_id, CAST(order_id AS BIGINT) AS order_id, rating
    FROM stored_ratings
),
accepted AS (
    SELECT order_key AS order_id, customer_key AS customer_id, rating FROM (
        SELECT *, row_number() OVER (PARTITION BY order_key
                                     ORDER BY rating DESC, customer_key ASC NULLS LAST) AS rn
        FROM batch
        WHERE order_key IS NOT NULL AND rating BETWEEN 1 AND 5
          AND order_key IN (SELECT order_id FROM deliveries WHERE delivered)
          AND order_key NOT IN (SELECT order_id FROM stored WHERE order_id IS NOT NULL)
    ) WHERE rn = 1
),
all_ratings AS (
    SELECT rating_id, customer_id, order_id, rating FROM stored
    UNION ALL
    SELECT (SELECT coalesce(max(rating_id), 0) FROM stored) + row_number() OVER (ORDER BY order_id),
           customer_id, order_id, rating
    FROM accepted
)
