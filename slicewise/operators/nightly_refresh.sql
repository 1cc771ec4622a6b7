SELECT 'lines' AS table_name, count(*) AS rows FROM lines
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'recipes', count(*) FROM recipes
UNION ALL SELECT 'ratings', count(*) FROM all_ratings
UNION ALL SELECT 'delivery_report', count(*) FROM order_lines o JOIN all_ratings r ON r.order_id = o.order_id
