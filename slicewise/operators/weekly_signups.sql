SELECT DATE '2021-01-01' + CAST(7 * (floor(date_diff('day', DATE '1970-01-04', registration_date) / 7) - floor(date_diff('day', DATE '1970-01-04', DATE '2021-01-01') / 7)) AS INTEGER) AS week_label, count(*) AS signups
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1
