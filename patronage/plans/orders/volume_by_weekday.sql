-- Lines per three-letter weekday name.
SELECT strftime(order_time, '%a') AS day_of_the_week, COUNT(*) AS number_of_pizzas_ordered
FROM customer_orders
GROUP BY 1
