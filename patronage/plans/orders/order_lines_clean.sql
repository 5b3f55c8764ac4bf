-- One row per order line with pizza name and presence flags.
SELECT co.order_id, co.customer_id, co.pizza_id, pn.pizza_name,
       co.exclusions IS NOT NULL AND co.exclusions NOT IN ('null', '') AS has_exclusions,
       co.extras IS NOT NULL AND co.extras NOT IN ('null', '') AS has_extras,
       co.order_time
FROM customer_orders co
LEFT JOIN pizza_names pn ON co.pizza_id = pn.pizza_id
