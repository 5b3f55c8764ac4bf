-- One row per payment date of every plan period, summed per subscriber.
WITH rows AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
periods AS (
    SELECT *, LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS end_date
    FROM rows
),
payments AS (
    SELECT p.customer_id, p.plan_id
    FROM periods p, RANGE(0, 60) AS months(m)
    WHERE (p.plan_id <> 3 OR m % 12 = 0)
      AND p.start_date + TO_MONTHS(CAST(m AS INTEGER)) <= DATE '2020-12-31'
      AND (p.end_date IS NULL OR p.start_date + TO_MONTHS(CAST(m AS INTEGER)) < p.end_date)
),
earned AS (
    SELECT customer_id, SUM(price) AS total FROM payments JOIN plans USING (plan_id) GROUP BY 1
)
SELECT k.customer_id, CAST(COALESCE(e.total, 0) AS DECIMAL(38, 2)) AS lifetime_value
FROM (SELECT DISTINCT customer_id FROM rows WHERE start_date <= DATE '2020-12-31') k
LEFT JOIN earned e ON k.customer_id = e.customer_id
