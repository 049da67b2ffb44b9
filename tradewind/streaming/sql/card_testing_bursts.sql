-- Five or more failed payments by one user within one ten-second window.
SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start, user_id, count(*) AS failures,
       count(DISTINCT order_id) AS order_count, coalesce(sum(amount::DECIMAL(26, 2)), 0)::DOUBLE AS total_amount,
       min(event_ts) AS first_failed_at, max(event_ts) AS last_failed_at
FROM (SELECT DISTINCT * FROM payment_events) WHERE status = 'failed' AND user_id IS NOT NULL
GROUP BY window_start, user_id HAVING count(*) >= 5
