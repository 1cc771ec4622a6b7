SELECT 'customer_orders' AS table_name, count(*) AS rows FROM customer_orders
UNION ALL
SELECT 'runner_orders' AS table_name, count(*) AS rows FROM runner_orders
UNION ALL
SELECT 'runners' AS table_name, count(*) AS rows FROM runners
UNION ALL
SELECT 'pizza_names' AS table_name, count(*) AS rows FROM pizza_names
UNION ALL
SELECT 'pizza_recipes' AS table_name, count(*) AS rows FROM pizza_recipes
UNION ALL
SELECT 'pizza_toppings' AS table_name, count(*) AS rows FROM pizza_toppings
UNION ALL
SELECT 'customerratings' AS table_name, count(*) AS rows FROM customerratings
UNION ALL
SELECT 'stored_ratings' AS table_name, count(*) AS rows FROM stored_ratings
