-- Charge dates counted from each plan's start, while the plan is in force, up to the end of 2020.
WITH periods AS (
    SELECT customer_id, plan_id, start_date,
           LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS end_date
    FROM (SELECT DISTINCT * FROM subscriptions)
),
dates AS (
    SELECT q.customer_id, q.plan_id, p.price, q.end_date,
           CAST(q.start_date + to_months(CAST(k * CASE WHEN q.plan_id = 3 THEN 12 ELSE 1 END AS INTEGER)) AS DATE) AS charge_date
    FROM periods q JOIN plans p ON p.plan_id = q.plan_id CROSS JOIN range(0, 60) r(k)
    WHERE p.price > 0
)
SELECT customer_id, charge_date, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY charge_date) AS charge_no, plan_id, price AS amount
FROM dates
WHERE charge_date <= DATE '2020-12-31' AND (end_date IS NULL OR charge_date < end_date)
