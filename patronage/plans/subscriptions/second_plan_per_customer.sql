-- Each subscriber's second distinct row.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn
    FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) s
)
SELECT customer_id, plan_id, start_date FROM ranked WHERE rn = 2
