-- Items and spend per customer and month.
SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month_start,
       COUNT(*) AS items, CAST(SUM(m.price) AS DECIMAL(38,2)) AS spend
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY 1, 2
