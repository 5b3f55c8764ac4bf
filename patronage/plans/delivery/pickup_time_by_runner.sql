-- Mean minutes from order to pickup per runner, over delivered lines.
WITH runs AS (
    SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_at
    FROM runner_orders
    WHERE pickup_time <> 'null'
)
SELECT r.runner_id, AVG(datediff('minute', co.order_time, r.pickup_at)) AS avg_time_taken_to_pickup
FROM customer_orders co
JOIN runs r ON co.order_id = r.order_id
GROUP BY r.runner_id
ORDER BY avg_time_taken_to_pickup
