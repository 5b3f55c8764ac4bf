-- Earliest item per member on or after the join day.
WITH member_items AS (
    SELECT p.customer_id, m.product_name, MIN(p.order_date) AS d
    FROM purchases p
    JOIN menu m ON p.product_id = m.product_id
    JOIN members mb ON p.customer_id = mb.customer_id
    WHERE p.order_date >= mb.join_date
    GROUP BY p.customer_id, m.product_name
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY d, product_name) AS rn
    FROM member_items
)
SELECT customer_id, product_name, d AS purchase_date
FROM ranked
WHERE rn = 1
