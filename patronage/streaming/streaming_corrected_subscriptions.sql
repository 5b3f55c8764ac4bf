-- The last message about each plan change, unless it withdraws the change.
SELECT change_id,
       ARG_MAX(customer_id, received_at) AS customer_id,
       ARG_MAX_NULL(plan_id, received_at) AS plan_id,
       ARG_MAX(start_date, received_at) AS start_date,
       CAST(MIN(received_at) AS DATE) > ARG_MAX(start_date, received_at) AS late,
       MIN(received_at) < MAX(received_at) AS corrected
FROM plan_change_log
GROUP BY change_id
HAVING ARG_MAX_NULL(plan_id, received_at) IS NOT NULL
