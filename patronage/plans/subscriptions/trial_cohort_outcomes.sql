-- Per month of the first known-plan row, the share of the cohort per second plan.
WITH known AS (
    SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name
    FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) s
    JOIN plans p ON s.plan_id = p.plan_id
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn
    FROM known
), cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', start_date) AS DATE) AS cohort_month
    FROM ranked WHERE rn = 1
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), moved AS (
    SELECT c.cohort_month, r.plan_name, COUNT(*) AS customers
    FROM cohorts c
    JOIN ranked r ON r.customer_id = c.customer_id AND r.rn = 2
    GROUP BY c.cohort_month, r.plan_name
)
SELECT m.cohort_month, m.plan_name, s.cohort_size, m.customers,
       CAST(((2000 * m.customers + s.cohort_size) // (2 * s.cohort_size)) / 10.0 AS DECIMAL(4,1))
           AS share_pct
FROM moved m
JOIN sizes s ON m.cohort_month = s.cohort_month
