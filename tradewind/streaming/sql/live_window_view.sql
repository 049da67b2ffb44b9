-- All three streams per ten-second window of arrival.
WITH events AS (
    SELECT received_at, 'behavior' AS source, NULL AS status, NULL AS order_total FROM behavior_events
    UNION ALL SELECT received_at, 'order', status, order_total FROM order_events
    UNION ALL SELECT received_at, 'payment', status, NULL FROM payment_events
)
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
       count(*) FILTER (source = 'behavior') AS behavior_events, count(*) FILTER (source = 'order') AS order_events,
       count(*) FILTER (source = 'payment') AS payment_events,
       count(*) FILTER (source = 'order' AND status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (source = 'payment' AND status = 'failed') AS failed_payments,
       coalesce(sum(order_total::DECIMAL(26, 2)), 0)::DOUBLE AS total_revenue
FROM events GROUP BY window_start
