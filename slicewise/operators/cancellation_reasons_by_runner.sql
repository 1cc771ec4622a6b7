SELECT runner_id, lower(cancellation) AS reason, count(*) AS orders
FROM deliveries WHERE NOT delivered GROUP BY 1, 2
