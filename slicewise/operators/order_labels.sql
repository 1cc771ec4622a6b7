WITH k AS (
    SELECT l.order_id, n.pizza_id, n.pizza_name, l.exclusion_ids, l.extra_ids
    FROM lines l JOIN pizza_names n ON n.pizza_id = l.pizza_id
),
g AS (SELECT DISTINCT order_id, pizza_name FROM k),
x AS (
    SELECT order_id, pizza_name, string_agg(t.topping_name, ',' ORDER BY t.topping_id) AS names
    FROM (SELECT DISTINCT order_id, pizza_name, unnest(exclusion_ids) AS id FROM k) e
    JOIN pizza_toppings t ON t.topping_id = e.id GROUP BY order_id, pizza_name
),
a AS (
    SELECT order_id, pizza_name, string_agg(t.topping_name, ',' ORDER BY t.topping_id) AS names
    FROM (SELECT DISTINCT order_id, pizza_name, unnest(extra_ids) AS id FROM k) e
    JOIN pizza_toppings t ON t.topping_id = e.id GROUP BY order_id, pizza_name
)
SELECT g.order_id, g.pizza_name,
       g.pizza_name || '  ' || coalesce('Exclude-' || x.names, '') || coalesce(',  Extra ' || a.names, '') AS label
FROM g LEFT JOIN x ON x.order_id = g.order_id AND x.pizza_name = g.pizza_name
LEFT JOIN a ON a.order_id = g.order_id AND a.pizza_name = g.pizza_name
