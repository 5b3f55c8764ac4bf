-- The ten most bought products; ties to the smaller product id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, m.product_id) AS INTEGER) AS rank_no,
       m.product_id, m.product_name, COUNT(*) AS times_bought
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_id, m.product_name
ORDER BY rank_no
LIMIT 10
