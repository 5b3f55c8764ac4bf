-- Per runner and order week aligned to 2021-01-01: outcomes, success percentage, minutes to pickup.
WITH runs AS (
    SELECT DISTINCT order_id, runner_id, pickup_time FROM runner_orders
), latest AS (
    SELECT order_id, MAX(order_time) AS ordered_at FROM customer_orders GROUP BY order_id
), orders AS (
    SELECT r.runner_id,
           CAST(l.ordered_at AS DATE)
               - CAST(((CAST(l.ordered_at AS DATE) - DATE '2021-01-01') % 7 + 7) % 7 AS INTEGER) AS week_start,
           r.pickup_time,
           CASE WHEN r.pickup_time <> 'null' THEN datediff('minute', l.ordered_at,
                CASE WHEN regexp_full_match(r.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN TRY_CAST(r.pickup_time AS TIMESTAMP) END) END AS minutes
    FROM runs r
    JOIN latest l ON r.order_id = l.order_id
)
SELECT runner_id, week_start,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE pickup_time <> 'null') AS delivered,
       COUNT(*) FILTER (WHERE pickup_time = 'null') AS cancelled,
       CASE WHEN COUNT(*) FILTER (WHERE pickup_time IS NOT NULL) > 0
            THEN 100.0::DOUBLE * COUNT(*) FILTER (WHERE pickup_time <> 'null')
                 / COUNT(*) FILTER (WHERE pickup_time IS NOT NULL) END AS success_pct,
       AVG(minutes) AS avg_pickup_minutes
FROM orders
GROUP BY runner_id, week_start
