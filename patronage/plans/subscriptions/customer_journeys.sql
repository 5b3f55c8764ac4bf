-- Plan history with names and prices of the chosen subscribers.
SELECT s.customer_id, p.plan_name, p.price, s.start_date
FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) s
JOIN plans p ON s.plan_id = p.plan_id
WHERE s.customer_id IN (9000000000001, 9100000000001, 9100000000002, 9100000000003,
                        9100000000005, 9100000000008, 9100000000013, 9100000000021)
ORDER BY s.customer_id, s.start_date, s.plan_id
