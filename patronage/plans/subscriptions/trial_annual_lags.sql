-- Every distinct (trial, annual) pair of a subscriber with the days between.
WITH rows AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)
SELECT t.customer_id, t.start_date AS trial_start, a.start_date AS annual_start,
       CAST(a.start_date - t.start_date AS INTEGER) AS days
FROM rows t
JOIN rows a ON t.customer_id = a.customer_id
WHERE t.plan_id = 0 AND a.plan_id = 3
