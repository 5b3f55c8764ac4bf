-- Most bought item name per customer; ties to the smallest name.
WITH counts AS (
    SELECT p.customer_id, m.product_name, COUNT(*) AS n
    FROM purchases p
    JOIN menu m ON p.product_id = m.product_id
    GROUP BY p.customer_id, m.product_name
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, product_name) AS rn
    FROM counts
)
SELECT customer_id, product_name, n AS times_purchased
FROM ranked
WHERE rn = 1
