-- Lines per customer and pizza name, no delivery filter.
SELECT co.customer_id, pn.pizza_name, COUNT(*) AS number_of_pizzas_delivered
FROM customer_orders co
JOIN pizza_names pn ON co.pizza_id = pn.pizza_id
GROUP BY co.customer_id, pn.pizza_name
ORDER BY co.customer_id, number_of_pizzas_delivered DESC
