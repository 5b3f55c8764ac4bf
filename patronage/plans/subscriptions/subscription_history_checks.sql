-- Subscribers whose history breaks an expected pattern.
WITH firsts AS (
    SELECT customer_id, plan_id,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn
    FROM subscriptions
), flags AS (
    SELECT s.customer_id,
           BOOL_OR(f.plan_id <> 0) AS starts_without_trial,
           COUNT(DISTINCT (s.start_date, s.plan_id)) > COUNT(DISTINCT s.start_date) AS same_day_change,
           BOOL_OR(s.plan_id NOT IN (SELECT plan_id FROM plans)) AS unknown_plan,
           COUNT(*) > COUNT(DISTINCT (s.start_date, s.plan_id)) AS repeated_row,
           COALESCE(MAX(s.start_date) > MIN(CASE WHEN s.plan_id = 4 THEN s.start_date END), FALSE)
               AS returns_after_churn
    FROM subscriptions s
    JOIN firsts f ON f.customer_id = s.customer_id AND f.rn = 1
    GROUP BY s.customer_id
)
SELECT * FROM flags
WHERE starts_without_trial OR same_day_change OR unknown_plan OR repeated_row OR returns_after_churn
