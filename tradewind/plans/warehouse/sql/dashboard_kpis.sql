-- The dashboard's headline figures.
FROM (
    SELECT count(*) AS analytics_rows, coalesce(sum(behavior_events), 0)::BIGINT AS total_behavior_events,
           coalesce(sum(order_events), 0)::BIGINT AS total_orders, coalesce(fsum(total_revenue), 0) AS total_revenue
    FROM {{raw_analytics}}
)
POSITIONAL JOIN (SELECT count(*) AS total_alerts, count(*) FILTER (severity = 'HIGH') AS high_alerts FROM {{raw_fraud}})
POSITIONAL JOIN (
    SELECT count(*) AS inventory_rows, avg(fulfillment_rate) AS avg_fulfillment_rate FROM {{raw_inventory}}
)
