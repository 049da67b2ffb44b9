-- Each order's earliest placed event, and whether the order was ever cancelled.
SELECT *, order_id IN (SELECT order_id FROM order_events WHERE status = 'cancelled') AS cancelled
FROM order_events WHERE status = 'placed'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, event_id) = 1
