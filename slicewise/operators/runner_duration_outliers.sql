WITH t AS (
    SELECT order_id, runner_id, duration_min, CAST(floor(distance_km / 5) * 5 AS INTEGER) AS band_km
    FROM deliveries WHERE delivered AND distance_km IS NOT NULL AND duration_min > 0
),
s AS (
    SELECT runner_id, band_km, avg(duration_min) AS band_mean_min, stddev_pop(duration_min) AS band_sd_min
    FROM t GROUP BY runner_id, band_km
)
SELECT t.order_id, t.runner_id, t.band_km, t.duration_min, s.band_mean_min, s.band_sd_min
FROM t JOIN s ON s.runner_id IS NOT DISTINCT FROM t.runner_id AND s.band_km = t.band_km
WHERE s.band_sd_min > 0 AND t.duration_min > s.band_mean_min + 3 * s.band_sd_min
