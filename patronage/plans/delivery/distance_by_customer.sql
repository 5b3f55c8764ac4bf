-- Mean parsed distance per customer over lines of orders with distance text.
WITH runs AS (
    SELECT DISTINCT order_id, CASE WHEN regexp_full_match(trim(replace(distance, 'km', '')), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END AS distance_km
    FROM runner_orders
    WHERE distance <> 'null'
)
SELECT co.customer_id, AVG(r.distance_km) AS avg_distance_travelled_km
FROM customer_orders co
JOIN runs r ON co.order_id = r.order_id
GROUP BY co.customer_id
ORDER BY avg_distance_travelled_km DESC
