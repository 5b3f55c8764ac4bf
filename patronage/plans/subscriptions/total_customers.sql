-- Distinct subscribers.
SELECT COUNT(DISTINCT customer_id) AS no_of_customers FROM subscriptions
