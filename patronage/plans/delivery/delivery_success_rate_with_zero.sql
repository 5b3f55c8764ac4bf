-- 100 * delivered / (delivered + cancelled) for every runner with rows.
WITH runs AS (SELECT DISTINCT order_id, runner_id, pickup_time FROM runner_orders),
outcomes AS (
    SELECT runner_id,
           COUNT(*) FILTER (WHERE pickup_time <> 'null') AS delivered,
           COUNT(*) FILTER (WHERE pickup_time = 'null') AS cancelled
    FROM runs
    GROUP BY runner_id
)
SELECT runner_id,
       CASE WHEN delivered + cancelled > 0
            THEN 100.0::DOUBLE * delivered / (delivered + cancelled) END AS successful_delivery_percentage
FROM outcomes
