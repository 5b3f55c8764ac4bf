-- One typed row per order.
SELECT DISTINCT order_id, runner_id,
       CASE WHEN pickup_time IS NULL THEN 'pending'
            WHEN pickup_time = 'null' THEN 'cancelled'
            ELSE 'delivered' END AS status,
       CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_at,
       CASE WHEN regexp_full_match(trim(replace(distance, 'km', '')), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END AS distance_km,
       CASE WHEN regexp_full_match(trim(regexp_replace(duration, '[a-z]', '', 'g')), '[0-9]+') THEN TRY_CAST(trim(regexp_replace(duration, '[a-z]', '', 'g')) AS BIGINT) END AS duration_mins
FROM runner_orders
