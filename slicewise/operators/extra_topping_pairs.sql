WITH numbered AS (SELECT row_number() OVER () AS line, extra_ids FROM lines),
wanted AS (
    SELECT DISTINCT line, id FROM (SELECT line, unnest(extra_ids) AS id FROM numbered)
    WHERE id IN (SELECT topping_id FROM pizza_toppings)
),
uses AS (SELECT id, count(*) AS uses FROM wanted GROUP BY id),
pairs AS (
    SELECT a.id AS topping_a, b.id AS topping_b, count(*) AS pizzas
    FROM wanted a JOIN wanted b ON a.line = b.line AND a.id < b.id GROUP BY ALL
)
SELECT topping_a, topping_b, pizzas,
       pizzas * (SELECT count(DISTINCT line) FROM wanted)::DOUBLE / (ua.uses::DOUBLE * ub.uses) AS lift
FROM pairs JOIN uses ua ON ua.id = topping_a JOIN uses ub ON ub.id = topping_b
