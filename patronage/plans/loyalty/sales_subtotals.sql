-- Every subtotal of purchases and spend over month, product and membership.
WITH flagged AS (
    SELECT date_trunc('month', p.order_date)::DATE AS month_start, p.product_id, n.price,
           CASE WHEN p.order_date >= m.join_date THEN 'Y' ELSE 'N' END AS member
    FROM purchases p
    LEFT JOIN members m ON m.customer_id = p.customer_id
    LEFT JOIN menu n ON n.product_id = p.product_id
)
SELECT month_start, product_id, member,
       GROUPING(month_start) = 1 AS all_months, GROUPING(product_id) = 1 AS all_products, GROUPING(member) = 1 AS all_members,
       COUNT(*) AS purchases, SUM(price)::DECIMAL(38, 2) AS spend
FROM flagged
GROUP BY CUBE (month_start, product_id, member)
