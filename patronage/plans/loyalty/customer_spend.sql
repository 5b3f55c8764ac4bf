-- Total spent per customer over purchases whose product is on the menu.
SELECT p.customer_id, CAST(SUM(m.price) AS DECIMAL(38,2)) AS total_spent
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
ORDER BY total_spent DESC
