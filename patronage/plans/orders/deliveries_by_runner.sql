-- Distinct delivered orders per runner.
SELECT runner_id, COUNT(DISTINCT order_id) AS successful_orders_delivered
FROM runner_orders
WHERE pickup_time <> 'null'
GROUP BY runner_id
ORDER BY successful_orders_delivered DESC
