WITH tm AS (SELECT map(list(topping_id), list(topping_name)) AS m FROM pizza_toppings),
k AS (
    SELECT l.order_id, l.pizza_id, n.pizza_name,
           array_to_string(list_filter(list_transform(l.exclusion_ids, lambda i: tm.m[i]), lambda s: s IS NOT NULL), ', ') AS x,
           array_to_string(list_filter(list_transform(l.extra_ids, lambda i: tm.m[i]), lambda s: s IS NOT NULL), ', ') AS a
    FROM lines l JOIN pizza_names n ON n.pizza_id = l.pizza_id, tm
)
SELECT order_id, pizza_id,
       pizza_name || CASE WHEN x <> '' THEN ' - Exclude ' || x ELSE '' END
                  || CASE WHEN a <> '' THEN ' - Extra ' || a ELSE '' END AS label
FROM k
