-- Number of subscribers with a basic start in 2020 after an earlier pro monthly row.
SELECT COUNT(DISTINCT b.customer_id) AS number_of_downgrades
FROM subscriptions b
JOIN subscriptions p ON p.customer_id = b.customer_id
WHERE b.plan_id = 1 AND b.start_date >= DATE '2020-01-01' AND b.start_date < DATE '2021-01-01'
  AND p.plan_id = 2 AND p.start_date < b.start_date
