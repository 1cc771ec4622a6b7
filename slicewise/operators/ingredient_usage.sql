WITH dl AS (
    SELECT l.* FROM lines l JOIN deliveries d ON d.order_id = l.order_id AND d.delivered
),
used AS (
    SELECT unnest(list_filter(coalesce(r.topping_ids, []::BIGINT[]), lambda t: NOT list_contains(dl.exclusion_ids, t))) AS topping_id
    FROM dl LEFT JOIN recipes r ON r.pizza_id = dl.pizza_id
    UNION ALL
    SELECT unnest(extra_ids) FROM dl
)
SELECT u.topping_id, t.topping_name, count(*) AS uses
FROM used u JOIN pizza_toppings t ON t.topping_id = u.topping_id
GROUP BY u.topping_id, t.topping_name ORDER BY uses DESC, u.topping_id
