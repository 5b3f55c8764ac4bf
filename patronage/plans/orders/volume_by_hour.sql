-- Lines per hour of day.
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_the_day, COUNT(*) AS number_of_pizzas_ordered
FROM customer_orders
GROUP BY 1
ORDER BY 1
