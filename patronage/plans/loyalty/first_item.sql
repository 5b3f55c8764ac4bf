-- Earliest item per customer; null dates last, ties to the smallest name.
WITH per_item AS (
    SELECT p.customer_id, m.product_name, MIN(p.order_date) AS first_date
    FROM purchases p
    JOIN menu m ON p.product_id = m.product_id
    GROUP BY p.customer_id, m.product_name
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY customer_id ORDER BY first_date ASC NULLS LAST, product_name) AS rn
    FROM per_item
)
SELECT customer_id, product_name, first_date AS first_order_date
FROM ranked
WHERE rn = 1
