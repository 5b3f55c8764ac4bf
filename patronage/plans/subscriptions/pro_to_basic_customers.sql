-- Subscribers with a basic start in 2020 after an earlier pro monthly row.
SELECT b.customer_id, MIN(b.start_date) AS basic_start
FROM subscriptions b
WHERE b.plan_id = 1 AND b.start_date >= DATE '2020-01-01' AND b.start_date < DATE '2021-01-01'
  AND EXISTS (SELECT 1 FROM subscriptions p
              WHERE p.customer_id = b.customer_id AND p.plan_id = 2 AND p.start_date < b.start_date)
GROUP BY b.customer_id
