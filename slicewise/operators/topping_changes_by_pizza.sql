WITH k AS (SELECT l.* FROM lines l WHERE l.pizza_id IN (SELECT pizza_id FROM pizza_names)),
c AS (
    SELECT pizza_id, unnest(extra_ids) AS topping_id, 1 AS added, 0 AS removed FROM k
    UNION ALL
    SELECT pizza_id, unnest(exclusion_ids), 0, 1 FROM k
)
SELECT pizza_id, topping_id, CAST(sum(added) AS BIGINT) AS added, CAST(sum(removed) AS BIGINT) AS removed
FROM c WHERE topping_id IN (SELECT topping_id FROM pizza_toppings) GROUP BY pizza_id, topping_id
