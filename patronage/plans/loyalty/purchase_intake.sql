-- Purchases per intake reason, first problem found wins.
SELECT reason, COUNT(*) AS "rows"
FROM (
    SELECT CASE WHEN p.order_date IS NULL THEN 'null_date'
                WHEN p.product_id IS NULL THEN 'null_product'
                WHEN NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = p.product_id)
                    THEN 'unknown_product'
                ELSE 'ok' END AS reason
    FROM purchases p
) labeled
GROUP BY reason
