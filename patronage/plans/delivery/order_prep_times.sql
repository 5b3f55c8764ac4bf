-- Per delivered order with lines: runner, line count, smallest minutes to pickup.
WITH runs AS (
    SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_at
    FROM runner_orders
    WHERE pickup_time <> 'null'
)
SELECT co.order_id, r.runner_id, COUNT(*) AS number_of_pizzas,
       MIN(datediff('minute', co.order_time, r.pickup_at)) AS time_taken
FROM customer_orders co
JOIN runs r ON co.order_id = r.order_id
GROUP BY co.order_id, r.runner_id
