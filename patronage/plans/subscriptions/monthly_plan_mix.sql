-- Subscribers per known plan in force at each month end between the first and last start.
WITH bounds AS (
    SELECT date_trunc('month', MIN(start_date)) AS lo, date_trunc('month', MAX(start_date)) AS hi
    FROM subscriptions
), month_ends AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) AS g(m)
), ranked AS (
    SELECT e.month_end, s.customer_id, s.plan_id,
           ROW_NUMBER() OVER (PARTITION BY e.month_end, s.customer_id
                              ORDER BY s.start_date DESC, s.plan_id DESC) AS rn
    FROM month_ends e
    JOIN subscriptions s ON s.start_date <= e.month_end
)
SELECT r.month_end, p.plan_name, COUNT(*) AS customers
FROM ranked r
JOIN plans p ON r.plan_id = p.plan_id
WHERE rn = 1
GROUP BY r.month_end, p.plan_name
