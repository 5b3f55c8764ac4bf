-- Subscribers per plan of the second known-plan row, with shares of all subscribers.
WITH known AS (
    SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name
    FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) s
    JOIN plans p ON s.plan_id = p.plan_id
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn
    FROM known
), counts AS (
    SELECT plan_name, COUNT(*) AS customer_plans FROM ranked WHERE rn = 2 GROUP BY plan_name
)
SELECT c.plan_name, c.customer_plans,
       CAST(((2000 * c.customer_plans + t.n) // (2 * t.n)) / 10.0 AS DECIMAL(4,1))
           AS percentage_customer_plans
FROM counts c, (SELECT COUNT(DISTINCT customer_id) AS n FROM subscriptions) t
