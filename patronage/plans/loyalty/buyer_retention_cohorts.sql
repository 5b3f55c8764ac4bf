-- Distinct buyers per first month and month since.
WITH months AS (
    SELECT DISTINCT customer_id, CAST(DATE_TRUNC('month', order_date) AS DATE) AS month
    FROM purchases WHERE order_date IS NOT NULL
),
firsts AS (SELECT customer_id, MIN(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1),
bought AS (
    SELECT cohort_month, CAST(DATE_DIFF('month', cohort_month, month) AS INTEGER) AS months_since, COUNT(*) AS buyers
    FROM months JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, buyers,
       CAST(((2000 * buyers + cohort_size) // (2 * cohort_size)) / 10.0 AS DECIMAL(4, 1)) AS retention_pct
FROM bought JOIN sizes USING (cohort_month)
