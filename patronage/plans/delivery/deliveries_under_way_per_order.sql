-- Every order against every delivery that had begun and was not over.
WITH trips AS (
    SELECT DISTINCT order_id, CAST(pickup_time AS TIMESTAMP) AS began,
           TRY_CAST(trim(regexp_replace(duration, '[a-z]', '', 'g')) AS BIGINT) AS mins
    FROM runner_orders
    WHERE regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND regexp_full_match(trim(regexp_replace(duration, '[a-z]', '', 'g')), '[0-9]+')
),
orders_in AS (
    SELECT order_id, MIN(order_time) AS ordered_at FROM customer_orders GROUP BY order_id
)
SELECT o.order_id, o.ordered_at, COUNT(t.order_id) AS under_way
FROM orders_in o
LEFT JOIN trips t ON t.began <= o.ordered_at AND o.ordered_at < t.began + to_minutes(t.mins)
GROUP BY o.order_id, o.ordered_at
