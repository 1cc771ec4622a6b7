SELECT runner_id, count(*) FILTER (WHERE NOT delivered) AS cancelled,
       count(*) FILTER (WHERE delivered) AS successful
FROM deliveries GROUP BY runner_id
