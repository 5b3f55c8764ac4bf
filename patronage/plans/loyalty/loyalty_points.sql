-- 10 points per unit of price, 20 on the bonus item.
SELECT p.customer_id,
       CAST(SUM(m.price * CASE WHEN m.product_name = 'Crème brûlée tart' THEN 20 ELSE 10 END)
            AS DECIMAL(38,2)) AS points
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
