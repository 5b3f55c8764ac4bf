-- Delivered lines with both exclusions and extras present.
SELECT COUNT(*) AS pizzas_delivered_with_extras_and_exclusions
FROM customer_orders
WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time <> 'null')
  AND exclusions IS NOT NULL AND exclusions NOT IN ('null', '')
  AND extras IS NOT NULL AND extras NOT IN ('null', '')
