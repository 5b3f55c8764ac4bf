-- Distance, duration and km per minute for each delivered order.
WITH runs AS (
    SELECT DISTINCT runner_id, order_id, CASE WHEN regexp_full_match(trim(replace(distance, 'km', '')), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END AS distance_km, CASE WHEN regexp_full_match(trim(regexp_replace(duration, '[a-z]', '', 'g')), '[0-9]+') THEN TRY_CAST(trim(regexp_replace(duration, '[a-z]', '', 'g')) AS BIGINT) END AS duration_mins
    FROM runner_orders
    WHERE pickup_time <> 'null'
)
SELECT runner_id, order_id, distance_km, duration_mins,
       CASE WHEN duration_mins <> 0 THEN distance_km / duration_mins END AS avg_speed_km_per_min
FROM runs
ORDER BY avg_speed_km_per_min
