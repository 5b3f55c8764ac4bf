-- Lines per weekday name and hour of day.
SELECT strftime(order_time, '%a') AS day_of_the_week,
       CAST(hour(order_time) AS INTEGER) AS hour_of_the_day,
       COUNT(*) AS number_of_pizzas_ordered
FROM customer_orders
GROUP BY 1, 2
