SELECT runner_id, CAST(100 * count(*) FILTER (WHERE delivered) // count(*) AS BIGINT) AS success_pct
FROM deliveries GROUP BY runner_id
