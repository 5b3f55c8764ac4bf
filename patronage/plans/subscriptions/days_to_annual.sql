-- Mean days over all (trial, annual) pairs, rounded half away from zero.
WITH rows AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)
SELECT CAST(ROUND(AVG(a.start_date - t.start_date)) AS BIGINT) AS avg_days_to_upgrade_to_annual
FROM rows t
JOIN rows a ON t.customer_id = a.customer_id
WHERE t.plan_id = 0 AND a.plan_id = 3
