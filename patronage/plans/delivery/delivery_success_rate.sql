-- 100 * delivered / (delivered + cancelled) per runner with a delivery.
WITH runs AS (SELECT DISTINCT order_id, runner_id, pickup_time FROM runner_orders),
outcomes AS (
    SELECT runner_id,
           COUNT(*) FILTER (WHERE pickup_time <> 'null') AS delivered,
           COUNT(*) FILTER (WHERE pickup_time = 'null') AS cancelled
    FROM runs
    GROUP BY runner_id
)
SELECT runner_id, 100.0::DOUBLE * delivered / (delivered + cancelled) AS successful_delivery_percentage
FROM outcomes
WHERE delivered > 0
