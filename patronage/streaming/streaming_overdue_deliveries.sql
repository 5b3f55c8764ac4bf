-- Timely pickups without a timely end within an hour, once messages have arrived two hours later.
WITH timely AS (
    SELECT * FROM delivery_updates
    WHERE received_at >= event_time AND received_at <= event_time + INTERVAL 60 MINUTES
)
SELECT DISTINCT p.order_id, p.runner_id, p.event_time AS picked_up_at
FROM timely p
WHERE p.status = 'picked_up'
  AND (SELECT MAX(received_at) FROM delivery_updates) > p.event_time + INTERVAL 120 MINUTES
  AND NOT EXISTS (
      SELECT 1 FROM timely e
      WHERE e.order_id = p.order_id AND e.status IN ('delivered', 'cancelled')
        AND e.event_time BETWEEN p.event_time AND p.event_time + INTERVAL 60 MINUTES)
