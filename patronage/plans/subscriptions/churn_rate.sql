-- All subscribers and the share who ever churned, half up to 1 decimal; no row without churn.
WITH totals AS (
    SELECT COUNT(DISTINCT customer_id) AS customer_count,
           COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS churned
    FROM subscriptions
)
SELECT customer_count,
       CAST(((2000 * churned + customer_count) // (2 * customer_count)) / 10.0 AS DECIMAL(4,1))
           AS proportion_churned
FROM totals
WHERE churned > 0
