-- Delivered lines per pizza name.
SELECT pn.pizza_name, COUNT(*) AS number_of_pizzas_delivered
FROM customer_orders co
JOIN pizza_names pn ON co.pizza_id = pn.pizza_id
WHERE co.order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time <> 'null')
GROUP BY pn.pizza_name
