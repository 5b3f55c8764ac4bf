-- Units and revenue per product id and month.
SELECT m.product_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month_start,
       m.product_name, COUNT(*) AS units, CAST(COUNT(*) * m.price AS DECIMAL(38,2)) AS revenue
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY m.product_id, 2, m.product_name, m.price
