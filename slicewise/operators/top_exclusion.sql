WITH u AS (
    SELECT id AS topping_id, count(*) AS uses FROM (SELECT unnest(exclusion_ids) AS id FROM lines) GROUP BY id
    ORDER BY uses DESC, topping_id LIMIT 1
)
SELECT t.topping_name, u.topping_id, u.uses FROM u JOIN pizza_toppings t ON t.topping_id = u.topping_id
