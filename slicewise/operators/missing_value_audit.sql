SELECT 'customer_orders' AS table_name, 'exclusions' AS column_name, CASE WHEN exclusions IS NULL THEN 'null' WHEN lower(trim(exclusions, ' ' || chr(9))) = '' THEN 'empty' WHEN lower(trim(exclusions, ' ' || chr(9))) = 'null' THEN 'null_text' ELSE 'value' END AS spelling, count(*) AS rows FROM customer_orders GROUP BY ALL
UNION ALL
SELECT 'customer_orders' AS table_name, 'extras' AS column_name, CASE WHEN extras IS NULL THEN 'null' WHEN lower(trim(extras, ' ' || chr(9))) = '' THEN 'empty' WHEN lower(trim(extras, ' ' || chr(9))) = 'null' THEN 'null_text' ELSE 'value' END AS spelling, count(*) AS rows FROM customer_orders GROUP BY ALL
UNION ALL
SELECT 'runner_orders' AS table_name, 'pickup_time' AS column_name, CASE WHEN pickup_time IS NULL THEN 'null' WHEN lower(trim(pickup_time, ' ' || chr(9))) = '' THEN 'empty' WHEN lower(trim(pickup_time, ' ' || chr(9))) = 'null' THEN 'null_text' ELSE 'value' END AS spelling, count(*) AS rows FROM runner_orders GROUP BY ALL
UNION ALL
SELECT 'runner_orders' AS table_name, 'distance' AS column_name, CASE WHEN distance IS NULL THEN 'null' WHEN lower(trim(distance, ' ' || chr(9))) = '' THEN 'empty' WHEN lower(trim(distance, ' ' || chr(9))) = 'null' THEN 'null_text' ELSE 'value' END AS spelling, count(*) AS rows FROM runner_orders GROUP BY ALL
UNION ALL
SELECT 'runner_orders' AS table_name, 'duration' AS column_name, CASE WHEN duration IS NULL THEN 'null' WHEN lower(trim(duration, ' ' || chr(9))) = '' THEN 'empty' WHEN lower(trim(duration, ' ' || chr(9))) = 'null' THEN 'null_text' ELSE 'value' END AS spelling, count(*) AS rows FROM runner_orders GROUP BY ALL
UNION ALL
SELECT 'runner_orders' AS table_name, 'cancellation' AS column_name, CASE WHEN cancellation IS NULL THEN 'null' WHEN lower(trim(cancellation, ' ' || chr(9))) = '' THEN 'empty' WHEN lower(trim(cancellation, ' ' || chr(9))) = 'null' THEN 'null_text' ELSE 'value' END AS spelling, count(*) AS rows FROM runner_orders GROUP BY ALL
