-- Each distinct row as a period ending at the next row's start.
WITH rows AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
periods AS (
    SELECT *, LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS end_date
    FROM rows
)
SELECT r.customer_id, r.plan_id, p.plan_name, r.start_date, r.end_date,
       CAST(r.end_date - r.start_date AS INTEGER) AS days
FROM periods r
LEFT JOIN plans p ON r.plan_id = p.plan_id
