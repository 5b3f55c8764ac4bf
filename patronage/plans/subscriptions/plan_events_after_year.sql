-- Distinct rows from 2021-01-01 on, per known plan name.
SELECT p.plan_name, COUNT(*) AS events
FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) s
JOIN plans p ON s.plan_id = p.plan_id
WHERE s.start_date >= DATE '2021-01-01'
GROUP BY p.plan_name
