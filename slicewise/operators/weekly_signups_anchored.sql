SELECT registration_date - CAST(((date_diff('day', DATE '2021-01-01', registration_date) % 7) + 7) % 7 AS INTEGER) AS week_start, count(*) AS signups
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1
