-- Per order day: lines, orders, customers, delivered and cancelled orders.
WITH status AS (
    SELECT DISTINCT order_id, pickup_time FROM runner_orders
), lines AS (
    SELECT CAST(order_time AS DATE) AS order_date, order_id, customer_id FROM customer_orders
)
SELECT l.order_date,
       COUNT(*) AS lines,
       COUNT(DISTINCT l.order_id) AS orders,
       COUNT(DISTINCT l.customer_id) AS customers,
       COUNT(DISTINCT CASE WHEN s.pickup_time <> 'null' THEN l.order_id END) AS delivered_orders,
       COUNT(DISTINCT CASE WHEN s.pickup_time = 'null' THEN l.order_id END) AS cancelled_orders
FROM lines l
LEFT JOIN status s ON l.order_id = s.order_id
GROUP BY l.order_date
