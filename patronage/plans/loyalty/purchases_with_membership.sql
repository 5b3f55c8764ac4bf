-- Every purchase with menu name and price, 'Y' from the join day on.
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN p.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS member
FROM purchases p
LEFT JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members mb ON p.customer_id = mb.customer_id
ORDER BY p.customer_id NULLS LAST, p.order_date NULLS LAST, m.price DESC NULLS LAST
