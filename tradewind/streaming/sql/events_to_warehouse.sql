-- The daily control totals, taken straight from the events.
WITH facts AS (
    SELECT window_start::DATE AS event_day, 1 AS analytics, behavior_events, order_events, total_revenue
    FROM {{analytics_windows}}
    UNION ALL BY NAME
    SELECT window_start::DATE AS event_day, 1 AS inventory, units_ordered FROM {{inventory_windows}}
    UNION ALL BY NAME
    SELECT event_ts::DATE AS event_day, 1 AS fraud FROM {{latest_payment_alerts}}
)
SELECT event_day, count(analytics) AS analytics_windows, count(inventory) AS inventory_windows, count(fraud) AS alerts,
       coalesce(sum(behavior_events), 0)::BIGINT AS behavior_events,
       coalesce(sum(order_events), 0)::BIGINT AS order_events,
       coalesce(sum(total_revenue::DECIMAL(26, 2)), 0)::DOUBLE AS total_revenue,
       coalesce(sum(units_ordered), 0)::BIGINT AS units_ordered
FROM facts GROUP BY event_day
