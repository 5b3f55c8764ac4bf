-- The best-selling (product_id, product_name), then its purchases per customer.
WITH best AS (
    SELECT m.product_id, m.product_name, COUNT(*) AS n
    FROM purchases p
    JOIN menu m ON p.product_id = m.product_id
    GROUP BY m.product_id, m.product_name
    ORDER BY n DESC, m.product_id
    LIMIT 1
)
SELECT p.customer_id, b.product_name, COUNT(*) AS times_bought
FROM purchases p
JOIN best b ON p.product_id = b.product_id
GROUP BY p.customer_id, b.product_name
ORDER BY times_bought DESC
