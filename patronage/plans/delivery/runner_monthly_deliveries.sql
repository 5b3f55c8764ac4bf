-- Per runner and pickup month: deliveries, kilometres and mean minutes.
WITH runs AS (
    SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_at, CASE WHEN regexp_full_match(trim(replace(distance, 'km', '')), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END AS km, CASE WHEN regexp_full_match(trim(regexp_replace(duration, '[a-z]', '', 'g')), '[0-9]+') THEN TRY_CAST(trim(regexp_replace(duration, '[a-z]', '', 'g')) AS BIGINT) END AS mins
    FROM runner_orders
    WHERE pickup_time <> 'null'
)
SELECT runner_id, CAST(date_trunc('month', pickup_at) AS DATE) AS month_start,
       COUNT(*) AS deliveries, SUM(km) AS total_km, AVG(mins) AS avg_duration_mins
FROM runs
WHERE pickup_at IS NOT NULL
GROUP BY 1, 2
