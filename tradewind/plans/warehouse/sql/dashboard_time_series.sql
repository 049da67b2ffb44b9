-- The points of the dashboard's four series.
WITH points AS (
    SELECT record_id, event_time AS point_time,
           unnest(['total_revenue', 'avg_order_value', 'behavior_events']) AS series,
           unnest([total_revenue, avg_order_value, behavior_events]) AS point_value
    FROM {{raw_analytics}}
    UNION ALL
    SELECT record_id, inventory_time, 'fulfillment_rate', fulfillment_rate FROM {{raw_inventory}}
)
SELECT series, row_number() OVER (PARTITION BY series ORDER BY point_time, record_id) AS point_no, record_id,
       point_time, point_value
FROM points WHERE point_time IS NOT NULL
