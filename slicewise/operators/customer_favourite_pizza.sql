WITH c AS (
    SELECT l.customer_id, l.pizza_id, n.pizza_name, count(*) AS pizzas
    FROM lines l JOIN pizza_names n ON n.pizza_id = l.pizza_id GROUP BY ALL
)
SELECT customer_id, pizza_id, pizza_name, pizzas FROM c
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pizzas DESC, pizza_id) = 1
