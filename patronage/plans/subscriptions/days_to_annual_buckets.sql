-- (trial, annual) pairs in upper-inclusive 30-day bands; lags over 360 days form a null band.
WITH rows AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
pairs AS (
    SELECT t.customer_id, a.start_date - t.start_date AS days
    FROM rows t
    JOIN rows a ON t.customer_id = a.customer_id
    WHERE t.plan_id = 0 AND a.plan_id = 3
), banded AS (
    SELECT customer_id, days,
           CASE WHEN days <= 30 THEN '0-30'
                WHEN days <= 360 THEN CAST(((days - 1) // 30) * 30 + 1 AS VARCHAR) || '-'
                                      || CAST(((days - 1) // 30) * 30 + 30 AS VARCHAR)
           END AS band
    FROM pairs
)
SELECT band AS days_after_trial, COUNT(DISTINCT customer_id) AS number_of_customers,
       CAST(ROUND(AVG(days)) AS BIGINT) AS avg_days_to_upgrade_to_annual
FROM banded
GROUP BY band
ORDER BY avg_days_to_upgrade_to_annual
