-- Members with purchases strictly before joining: first purchase, lag and spend before.
SELECT p.customer_id, MIN(p.order_date) AS first_purchase, mb.join_date,
       CAST(mb.join_date - MIN(p.order_date) AS INTEGER) AS days_to_join,
       COUNT(*) AS purchases_before_join,
       CAST(SUM(m.price) AS DECIMAL(38,2)) AS spend_before_join
FROM purchases p
JOIN members mb ON p.customer_id = mb.customer_id
LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < mb.join_date
GROUP BY p.customer_id, mb.join_date
