-- Per customer, delivered lines changed (exclusions OR extras present) against the rest.
WITH lines AS (
    SELECT customer_id,
           (exclusions IS NOT NULL AND exclusions NOT IN ('null', ''))
           OR (extras IS NOT NULL AND extras NOT IN ('null', '')) AS changed
    FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time <> 'null')
)
SELECT customer_id,
       COUNT(*) FILTER (WHERE changed) AS changes,
       COUNT(*) FILTER (WHERE NOT changed) AS no_changes
FROM lines
GROUP BY customer_id
ORDER BY customer_id
