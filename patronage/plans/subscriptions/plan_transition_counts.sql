-- Moves between consecutive distinct rows of each history.
WITH rows AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
moves AS (
    SELECT customer_id, plan_id AS from_plan_id,
           LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS to_plan_id
    FROM rows
)
SELECT from_plan_id, to_plan_id, COUNT(*) AS transitions, COUNT(DISTINCT customer_id) AS customers
FROM moves
WHERE to_plan_id IS NOT NULL
GROUP BY from_plan_id, to_plan_id
