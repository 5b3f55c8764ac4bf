-- Scores from the number of customers with strictly worse values.
WITH c AS (
    SELECT p.customer_id, MAX(p.order_date) AS last_visit, COUNT(DISTINCT p.order_date) AS visits,
           COALESCE(SUM(m.price), 0)::DECIMAL(38, 2) AS spent
    FROM purchases p LEFT JOIN menu m USING (product_id)
    WHERE p.order_date IS NOT NULL AND p.customer_id <> 'WALK-IN'
    GROUP BY p.customer_id
)
SELECT customer_id, last_visit, visits, spent,
       (1 + 5 * (RANK() OVER (ORDER BY last_visit) - 1) // COUNT(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (RANK() OVER (ORDER BY visits) - 1) // COUNT(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (RANK() OVER (ORDER BY spent) - 1) // COUNT(*) OVER ())::INTEGER AS spend_score
FROM c
