-- All 360 windows of every hour with an event.
WITH summary AS {{analytics_windows}},
hours AS (SELECT DISTINCT date_trunc('hour', window_start) AS hour_start FROM summary),
spine AS (
    SELECT unnest(range(hour_start, hour_start + INTERVAL 1 HOUR, INTERVAL 10 SECOND)) AS window_start FROM hours
)
SELECT window_start, coalesce(behavior_events, 0) AS behavior_events, coalesce(order_events, 0) AS order_events,
       coalesce(total_revenue, 0) AS total_revenue, coalesce(top_action, 'none') AS top_action
FROM spine LEFT JOIN summary USING (window_start)
