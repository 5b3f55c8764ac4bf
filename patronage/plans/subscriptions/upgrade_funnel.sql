-- Every chain of trial, basic, pro and annual starts in that order within 365 days.
WITH e AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
one AS (SELECT DISTINCT customer_id, start_date AS began, start_date FROM e WHERE plan_id = 0),
two AS (SELECT DISTINCT o.customer_id, o.began, e.start_date FROM one o JOIN e USING (customer_id)
        WHERE e.plan_id = 1 AND e.start_date > o.start_date AND e.start_date <= o.began + 365),
three AS (SELECT DISTINCT o.customer_id, o.began, e.start_date FROM two o JOIN e USING (customer_id)
          WHERE e.plan_id = 2 AND e.start_date > o.start_date AND e.start_date <= o.began + 365),
four AS (SELECT DISTINCT o.customer_id, o.began, e.start_date FROM three o JOIN e USING (customer_id)
         WHERE e.plan_id = 3 AND e.start_date > o.start_date AND e.start_date <= o.began + 365),
counts AS (
    SELECT 1 AS step, 0 AS plan_id, COUNT(DISTINCT customer_id) AS customers FROM one
    UNION ALL SELECT 2, 1, COUNT(DISTINCT customer_id) FROM two
    UNION ALL SELECT 3, 2, COUNT(DISTINCT customer_id) FROM three
    UNION ALL SELECT 4, 3, COUNT(DISTINCT customer_id) FROM four
)
SELECT step, plan_id, customers,
       CASE WHEN MAX(customers) OVER () > 0
            THEN CAST((customers * 2000 + MAX(customers) OVER ()) // (2 * MAX(customers) OVER ()) / 10 AS DECIMAL(4, 1)) END AS share_pct
FROM counts
