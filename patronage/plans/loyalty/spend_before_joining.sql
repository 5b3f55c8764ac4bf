-- Items and spend per member with order_date <= join_date.
SELECT p.customer_id, COUNT(*) AS items_bought, CAST(SUM(m.price) AS DECIMAL(38,2)) AS total_spent
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
JOIN members mb ON p.customer_id = mb.customer_id
WHERE p.order_date <= mb.join_date
GROUP BY p.customer_id
