WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS month FROM customer_orders
),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_after,
       count(*) AS customers
FROM active a JOIN first f ON f.customer_id = a.customer_id
GROUP BY 1, 2
