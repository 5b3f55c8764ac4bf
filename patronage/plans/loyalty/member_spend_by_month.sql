-- Monthly purchases and spend, split by membership on the purchase day.
SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month_start,
       CASE WHEN p.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS member,
       COUNT(*) AS purchases, CAST(SUM(m.price) AS DECIMAL(38,2)) AS spend
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members mb ON p.customer_id = mb.customer_id
WHERE p.order_date IS NOT NULL
GROUP BY 1, 2
