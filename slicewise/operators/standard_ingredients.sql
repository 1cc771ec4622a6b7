SELECT DISTINCT n.pizza_id, n.pizza_name, t.topping_id, t.topping_name
FROM pizza_names n JOIN (SELECT pizza_id, unnest(topping_ids) AS tid FROM recipes) r ON r.pizza_id = n.pizza_id
JOIN pizza_toppings t ON t.topping_id = r.tid
