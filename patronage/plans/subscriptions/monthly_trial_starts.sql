-- Distinct trial rows per month.
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, COUNT(*) AS plan_count
FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE plan_id = 0) t
GROUP BY 1
ORDER BY 1
