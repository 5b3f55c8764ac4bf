-- Spend, visit days, points and membership per purchasing customer.
WITH stats AS (
    SELECT p.customer_id,
           CAST(SUM(m.price) AS DECIMAL(38,2)) AS total_spent,
           COUNT(DISTINCT p.order_date) AS visit_days,
           CAST(SUM(m.price * CASE WHEN m.product_name = 'Crème brûlée tart' THEN 20 ELSE 10 END)
                AS DECIMAL(38,2)) AS points
    FROM purchases p
    LEFT JOIN menu m ON p.product_id = m.product_id
    GROUP BY p.customer_id
)
SELECT s.customer_id, s.total_spent, s.visit_days, s.points,
       mb.customer_id IS NOT NULL AS is_member, mb.join_date
FROM stats s
LEFT JOIN members mb ON s.customer_id = mb.customer_id
