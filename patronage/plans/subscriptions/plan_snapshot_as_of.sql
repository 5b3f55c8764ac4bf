-- Each subscriber's row in force on 2020-12-31.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
    FROM subscriptions
    WHERE start_date <= DATE '2020-12-31'
)
SELECT r.customer_id, r.plan_id, p.plan_name, r.start_date
FROM ranked r
LEFT JOIN plans p ON r.plan_id = p.plan_id
WHERE rn = 1
