-- Mean parsed distance per customer, each order once.
WITH runs AS (
    SELECT DISTINCT order_id, CASE WHEN regexp_full_match(trim(replace(distance, 'km', '')), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END AS distance_km
    FROM runner_orders
    WHERE distance <> 'null'
), orders AS (
    SELECT DISTINCT order_id, customer_id FROM customer_orders
)
SELECT o.customer_id, AVG(r.distance_km) AS avg_distance_travelled_km
FROM orders o
JOIN runs r ON o.order_id = r.order_id
GROUP BY o.customer_id
