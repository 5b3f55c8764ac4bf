-- Mean smallest minutes to pickup per number of pizzas in the order.
WITH runs AS (
    SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_at
    FROM runner_orders
    WHERE pickup_time <> 'null'
), per_order AS (
    SELECT co.order_id, COUNT(*) AS number_of_pizzas,
           MIN(datediff('minute', co.order_time, r.pickup_at)) AS time_taken
    FROM customer_orders co
    JOIN runs r ON co.order_id = r.order_id
    GROUP BY co.order_id
)
SELECT number_of_pizzas, AVG(time_taken) AS prep_time_mins
FROM per_order
GROUP BY number_of_pizzas
ORDER BY number_of_pizzas DESC
