-- Distinct subscribers starting an annual plan in 2020.
SELECT COUNT(DISTINCT customer_id) AS annual_upgrade_customers
FROM subscriptions
WHERE plan_id = 3 AND start_date >= DATE '2020-01-01' AND start_date < DATE '2021-01-01'
