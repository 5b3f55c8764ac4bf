-- The delivered order with the most lines; ties to the smallest id.
SELECT order_id, COUNT(*) AS delivered_pizzas
FROM customer_orders
WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time <> 'null')
GROUP BY order_id
ORDER BY delivered_pizzas DESC, order_id
LIMIT 1
