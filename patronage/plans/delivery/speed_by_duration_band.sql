-- Deliveries and mean km per minute per 10-minute duration band.
WITH runs AS (
    SELECT DISTINCT order_id,
           CASE WHEN regexp_full_match(trim(replace(distance, 'km', '')), '[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END AS km,
           CASE WHEN regexp_full_match(trim(regexp_replace(duration, '[a-z]', '', 'g')), '[0-9]+')
                THEN TRY_CAST(trim(regexp_replace(duration, '[a-z]', '', 'g')) AS BIGINT) END AS mins
    FROM runner_orders
    WHERE pickup_time <> 'null'
)
SELECT CAST((mins // 10) * 10 AS VARCHAR) || '-' || CAST((mins // 10) * 10 + 9 AS VARCHAR) AS duration_band,
       (mins // 10) * 10 AS band_start,
       COUNT(*) AS deliveries,
       AVG(km / mins) AS avg_speed_km_per_min
FROM runs
WHERE km IS NOT NULL AND mins > 0
GROUP BY 1, 2
ORDER BY band_start
