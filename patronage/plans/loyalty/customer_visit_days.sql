-- Distinct non-null purchase days per customer.
SELECT customer_id, COUNT(DISTINCT order_date) AS total_visits
FROM purchases
GROUP BY customer_id
ORDER BY total_visits DESC
