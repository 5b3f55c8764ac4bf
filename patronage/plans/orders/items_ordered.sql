-- Number of order lines.
SELECT COUNT(*) AS total_pizzas_ordered FROM customer_orders
