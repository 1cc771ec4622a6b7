SELECT 'pizza' AS kind, count(*) AS rows, count(DISTINCT pizza_id) AS distinct_ids
FROM lines WHERE pizza_id IS NOT NULL AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL
SELECT 'exclusion', count(*), count(DISTINCT id) FROM (SELECT unnest(exclusion_ids) AS id FROM lines)
WHERE id NOT IN (SELECT topping_id FROM pizza_toppings)
UNION ALL
SELECT 'extra', count(*), count(DISTINCT id) FROM (SELECT unnest(extra_ids) AS id FROM lines)
WHERE id NOT IN (SELECT topping_id FROM pizza_toppings)
UNION ALL
SELECT 'runner', count(*), count(DISTINCT runner_id) FROM deliveries
WHERE runner_id IS NOT NULL AND runner_id NOT IN (SELECT runner_id FROM runners)
