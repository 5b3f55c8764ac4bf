-- Present runner text that does not parse.
WITH runs AS (SELECT DISTINCT * FROM runner_orders)
SELECT order_id, 'pickup_time' AS column_name, pickup_time AS raw_value
FROM runs WHERE pickup_time <> 'null' AND (CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(pickup_time AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT order_id, 'distance', distance
FROM runs WHERE distance <> 'null' AND (CASE WHEN regexp_full_match(trim(replace(distance, 'km', '')), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END) IS NULL
UNION ALL
SELECT order_id, 'duration', duration
FROM runs WHERE duration <> 'null' AND (CASE WHEN regexp_full_match(trim(regexp_replace(duration, '[a-z]', '', 'g')), '[0-9]+') THEN TRY_CAST(trim(regexp_replace(duration, '[a-z]', '', 'g')) AS BIGINT) END) IS NULL
