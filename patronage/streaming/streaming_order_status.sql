-- Every order known from its lines or its runner row, with its pizzas, first order time and status.
WITH lines AS (
    SELECT order_id, COUNT(*) AS pizzas, MIN(order_time) AS ordered_at FROM customer_orders GROUP BY order_id
),
runs AS (
    SELECT DISTINCT order_id, runner_id,
           CASE WHEN pickup_time = 'null' THEN 'cancelled'
                WHEN pickup_time IS NULL THEN 'pending'
                ELSE 'delivered' END AS status
    FROM runner_orders
)
SELECT order_id, COALESCE(status, 'unassigned') AS status, runner_id, COALESCE(pizzas, 0) AS pizzas, ordered_at
FROM lines FULL JOIN runs USING (order_id)
