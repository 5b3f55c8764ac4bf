-- Lines and distinct orders per order day.
SELECT CAST(order_time AS DATE) AS order_date, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders
FROM customer_orders
GROUP BY 1
