-- Subscribers per known plan in force on 2020-12-31, as shares of: SELECT COUNT(DISTINCT customer_id) FROM subscriptions.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
    FROM subscriptions
    WHERE start_date <= DATE '2020-12-31'
), counts AS (
    SELECT p.plan_name, COUNT(*) AS customer_plans
    FROM ranked r
    JOIN plans p ON r.plan_id = p.plan_id
    WHERE rn = 1
    GROUP BY p.plan_name
)
SELECT c.plan_name, c.customer_plans,
       CAST(((2000 * c.customer_plans + t.n) // (2 * t.n)) / 10.0 AS DECIMAL(4,1))
           AS percentage_customer_plans
FROM counts c, (SELECT COUNT(DISTINCT customer_id) FROM subscriptions) AS t(n)
