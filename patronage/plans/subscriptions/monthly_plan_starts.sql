-- Distinct rows and subscribers per start month and plan id.
SELECT CAST(date_trunc('month', s.start_date) AS DATE) AS month_start, s.plan_id, p.plan_name,
       COUNT(*) AS starts, COUNT(DISTINCT s.customer_id) AS customers
FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) s
LEFT JOIN plans p ON s.plan_id = p.plan_id
GROUP BY 1, s.plan_id, p.plan_name
