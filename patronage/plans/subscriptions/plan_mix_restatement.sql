-- For every month end, the last message by then about each change, and the last message of all.
WITH months AS (
    SELECT CAST(last_day(UNNEST(generate_series(date_trunc('month', MIN(received_at)), MAX(received_at), INTERVAL 1 MONTH))) AS DATE) AS month_end
    FROM plan_change_log
),
known AS (
    SELECT month_end, FALSE AS today, change_id, ARG_MAX(customer_id, received_at) AS c,
           ARG_MAX_NULL(plan_id, received_at) AS p, ARG_MAX(start_date, received_at) AS s
    FROM months JOIN plan_change_log ON received_at < month_end + 1
    GROUP BY month_end, change_id
    UNION ALL
    SELECT month_end, TRUE, change_id, ARG_MAX(customer_id, received_at), ARG_MAX_NULL(plan_id, received_at), ARG_MAX(start_date, received_at)
    FROM months CROSS JOIN plan_change_log
    GROUP BY month_end, change_id
),
in_force AS (
    SELECT month_end, today, c, ARG_MAX(p, (s, p)) AS plan_id
    FROM known
    WHERE p IS NOT NULL AND s <= month_end
    GROUP BY month_end, today, c
)
SELECT month_end, plan_id, COUNT(*) FILTER (NOT today) AS reported, COUNT(*) FILTER (today) AS restated
FROM in_force
GROUP BY month_end, plan_id
