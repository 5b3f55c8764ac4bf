-- Order ids present in only one of the two tables.
SELECT order_id, 'no_lines' AS problem
FROM (SELECT DISTINCT order_id FROM runner_orders) r
WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
UNION ALL
SELECT order_id, 'no_runner_row' AS problem
FROM (SELECT DISTINCT order_id FROM customer_orders) c
WHERE order_id NOT IN (SELECT order_id FROM runner_orders)
