SELECT coalesce(lower(cancellation), 'delivered') AS reason, count(*) AS orders,
       count(*) / (SELECT count(*) FROM deliveries) AS share
FROM deliveries GROUP BY 1
