-- Members' January 2021 points: double on join day to day 6, else double on the bonus item.
SELECT p.customer_id,
       CAST(SUM(m.price * CASE
                WHEN p.order_date BETWEEN mb.join_date AND mb.join_date + 6 THEN 20
                WHEN m.product_name = 'Crème brûlée tart' THEN 20
                ELSE 10 END) AS DECIMAL(38,2)) AS points
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
JOIN members mb ON p.customer_id = mb.customer_id
WHERE p.order_date >= DATE '2021-01-01' AND p.order_date < DATE '2021-02-01'
GROUP BY p.customer_id
ORDER BY points DESC
