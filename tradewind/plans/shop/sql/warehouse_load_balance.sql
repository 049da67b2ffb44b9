-- Each warehouse's events in every active hour, against the hour's mean.
WITH events AS (
    SELECT DISTINCT event_id, warehouse_id, date_trunc('hour', event_ts) AS hour_start
    FROM order_events WHERE warehouse_id IS NOT NULL
),
grid AS (
    SELECT hour_start, unnest((SELECT list(DISTINCT warehouse_id) FROM events)) AS warehouse_id
    FROM events GROUP BY hour_start
),
loads AS (
    SELECT hour_start, warehouse_id, count(event_id) AS event_count,
           count(event_id) * count(*) OVER same_hour / sum(count(event_id)) OVER same_hour AS load_ratio
    FROM grid LEFT JOIN events USING (hour_start, warehouse_id) GROUP BY hour_start, warehouse_id
    WINDOW same_hour AS (PARTITION BY hour_start)
)
SELECT *, CASE WHEN load_ratio > 2 THEN 'overloaded' WHEN load_ratio < 0.5 THEN 'underused' ELSE 'normal' END
              AS load_state
FROM loads
