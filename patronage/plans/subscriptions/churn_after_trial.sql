-- Subscribers whose second row is churn, and their whole-number share of all.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn
    FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) s
), counts AS (
    SELECT (SELECT COUNT(*) FROM ranked WHERE rn = 2 AND plan_id = 4) AS n,
           (SELECT COUNT(DISTINCT customer_id) FROM subscriptions) AS population
)
SELECT n AS churn_after_trial_customers,
       CASE WHEN n > 0 THEN CAST((200 * n + population) // (2 * population) AS DECIMAL(3,0)) END
           AS percentage_churned
FROM counts
