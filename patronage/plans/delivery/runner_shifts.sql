-- A pickup four hours or more after the runner's previous one starts a new shift.
WITH pickups AS (
    SELECT DISTINCT order_id, runner_id, CAST(pickup_time AS TIMESTAMP) AS pickup_at
    FROM runner_orders
    WHERE regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND TRY_CAST(pickup_time AS TIMESTAMP) IS NOT NULL
),
marked AS (
    SELECT *, COALESCE(pickup_at - LAG(pickup_at) OVER past >= INTERVAL 4 HOURS, TRUE) AS is_new
    FROM pickups
    WINDOW past AS (PARTITION BY runner_id ORDER BY pickup_at, order_id)
),
numbered AS (
    SELECT *, COUNT(*) FILTER (is_new) OVER (PARTITION BY runner_id ORDER BY pickup_at, order_id) AS shift
    FROM marked
)
SELECT runner_id, MIN(pickup_at) AS shift_start, MAX(pickup_at) AS shift_end, COUNT(*) AS deliveries
FROM numbered
GROUP BY runner_id, shift
