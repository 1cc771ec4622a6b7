WITH cheese AS (
    SELECT list(topping_id) AS ids FROM pizza_toppings WHERE lower(trim(topping_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'cheese'
)
SELECT l.*,
       CAST(CASE l.pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END AS INTEGER) AS base_price,
       CAST(CASE l.pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END
            + CASE WHEN len(list_intersect(l.extra_ids, coalesce(cheese.ids, []::BIGINT[]))) > 0 THEN 1 ELSE 0 END AS INTEGER) AS price_with_cheese,
       CAST(CASE l.pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END + len(l.extra_ids) AS INTEGER) AS price_with_extras
FROM lines l, cheese
