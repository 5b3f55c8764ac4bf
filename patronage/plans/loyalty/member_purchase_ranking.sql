-- Membership-flagged purchases; member rows ranked by date with gaps.
WITH flagged AS (
    SELECT p.customer_id, p.order_date, m.product_name, m.price,
           CASE WHEN p.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS member
    FROM purchases p
    LEFT JOIN menu m ON p.product_id = m.product_id
    LEFT JOIN members mb ON p.customer_id = mb.customer_id
)
SELECT *,
       CAST(CASE WHEN member = 'Y'
                 THEN RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END
            AS INTEGER) AS ranking
FROM flagged
