-- Per registered runner: outcomes, success percentage and mean delivered distance.
WITH runs AS (
    SELECT DISTINCT order_id, runner_id, pickup_time, distance FROM runner_orders
), outcomes AS (
    SELECT runner_id,
           COUNT(*) AS orders,
           COUNT(*) FILTER (WHERE pickup_time <> 'null') AS delivered,
           COUNT(*) FILTER (WHERE pickup_time = 'null') AS cancelled,
           COUNT(*) FILTER (WHERE pickup_time IS NULL) AS pending,
           AVG(CASE WHEN pickup_time <> 'null' THEN CASE WHEN regexp_full_match(trim(replace(distance, 'km', '')), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END END) AS avg_distance_km
    FROM runs
    GROUP BY runner_id
)
SELECT r.runner_id, r.registration_date,
       COALESCE(o.orders, 0) AS orders, COALESCE(o.delivered, 0) AS delivered,
       COALESCE(o.cancelled, 0) AS cancelled, COALESCE(o.pending, 0) AS pending,
       CASE WHEN o.delivered + o.cancelled > 0
            THEN 100.0::DOUBLE * o.delivered / (o.delivered + o.cancelled) END AS success_pct,
       o.avg_distance_km
FROM runners r
LEFT JOIN outcomes o ON r.runner_id = o.runner_id
