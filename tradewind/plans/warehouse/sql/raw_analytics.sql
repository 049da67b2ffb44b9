-- The well-formed traffic summaries, with the first of the three replayed runs that sees each.
SELECT f[1]::TIMESTAMP AS event_time, f[2]::BIGINT AS behavior_events, f[3] AS top_action, f[4] AS top_product,
       f[5] AS top_category, f[6]::BIGINT AS order_events, f[7]::DOUBLE AS avg_order_value,
       f[8]::DOUBLE AS total_revenue, f[9]::BIGINT AS orders_placed, f[10]::BIGINT AS orders_delivered,
       f[11]::BIGINT AS orders_cancelled, record_id, first_run
FROM {{exported_records}} WHERE file_kind = 'analytics_summary'
