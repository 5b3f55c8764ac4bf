-- Baskets joined with themselves on customer and day.
WITH items AS (
    SELECT DISTINCT customer_id, order_date, product_id
    FROM purchases JOIN menu USING (product_id)
    WHERE order_date IS NOT NULL AND customer_id <> 'WALK-IN'
),
single AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY 1),
total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM items)),
pairs AS (
    SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, COUNT(*) AS baskets
    FROM items a JOIN items b
      ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT product_id_a, product_id_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT n FROM total) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON product_id_a = a.product_id JOIN single b ON product_id_b = b.product_id
