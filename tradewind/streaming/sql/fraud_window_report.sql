-- Payments, failures, alerts and cancelled orders of every ten-second window.
WITH by_status AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start, status, count(*) AS n,
           count(*) FILTER (status IN ('initiated', 'success')
                            AND (amount > 200000 OR (amount > 50000 AND account_age_days < 7))) AS alerts
    FROM payment_events
    WHERE status NOT IN ('initiated', 'success')
       OR status || user_id || payment_id || amount || account_age_days IS NOT NULL
    GROUP BY window_start, status
),
paid AS (
    SELECT window_start, sum(n) AS events, string_agg(status || '=' || n, '  ' ORDER BY n DESC, status) AS listed,
           sum(n) FILTER (status = 'failed') AS failed, sum(alerts) AS alerts
    FROM by_status GROUP BY window_start
),
ordered AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start, count(*) AS events,
           count(*) FILTER (status = 'cancelled') AS cancelled
    FROM order_events WHERE status IS NOT NULL GROUP BY window_start
)
SELECT window_start, coalesce(paid.events, 0)::BIGINT AS payments, coalesce(listed, 'none') AS statuses,
       coalesce(failed, 0)::BIGINT AS failed_payments, coalesce(alerts, 0)::BIGINT AS alerts_raised,
       coalesce(ordered.events, 0) AS order_events, coalesce(cancelled, 0) AS cancelled_orders
FROM paid FULL JOIN ordered USING (window_start)
