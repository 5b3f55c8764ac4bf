-- The value of every subscriber at every month end, compared with the month before.
WITH month_ends AS (
    SELECT CAST(last_day(UNNEST(generate_series(date_trunc('month', MIN(start_date)), MAX(start_date), INTERVAL 1 MONTH))) AS DATE) AS month_end
    FROM subscriptions
),
customers AS (SELECT DISTINCT customer_id FROM subscriptions),
in_force AS (
    SELECT c.customer_id, m.month_end, ARG_MAX(s.plan_id, (s.start_date, s.plan_id)) AS plan_id
    FROM customers c CROSS JOIN month_ends m
    LEFT JOIN subscriptions s ON s.customer_id = c.customer_id AND s.start_date <= m.month_end
    GROUP BY 1, 2
),
valued AS (
    SELECT f.customer_id, f.month_end,
           COALESCE(CASE WHEN f.plan_id = 3 THEN FLOOR(p.price * 100 / 12 + 0.5) / 100 ELSE p.price END, 0)::DECIMAL(38, 2) AS v
    FROM in_force f LEFT JOIN plans p ON p.plan_id = f.plan_id
),
pairs AS (
    SELECT month_end, v, COALESCE(LAG(v) OVER past, 0) AS u,
           COALESCE(MAX(v) OVER (PARTITION BY customer_id ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
    FROM valued
    WINDOW past AS (PARTITION BY customer_id ORDER BY month_end)
)
SELECT month_end,
       SUM(u) AS opening,
       SUM(CASE WHEN v > u AND u = 0 AND most = 0 THEN v - u ELSE 0 END) AS new_revenue,
       SUM(CASE WHEN v > u AND u = 0 AND most > 0 THEN v - u ELSE 0 END) AS returning_revenue,
       SUM(CASE WHEN v > u AND u > 0 THEN v - u ELSE 0 END) AS expansion,
       SUM(CASE WHEN v < u AND v > 0 THEN v - u ELSE 0 END) AS contraction,
       SUM(CASE WHEN v < u AND v = 0 THEN v - u ELSE 0 END) AS churned,
       SUM(v) AS closing
FROM pairs
GROUP BY month_end
