-- The well-formed stock summaries, with the first of the three replayed runs that sees each.
SELECT f[1]::TIMESTAMP AS inventory_time, f[2]::BIGINT AS order_events, f[3]::BIGINT AS units_ordered,
       f[4]::BIGINT AS units_delivered, f[5]::BIGINT AS units_cancelled, f[6]::DOUBLE AS fulfillment_rate,
       f[7] AS top_warehouse, f[8] AS top_product, f[9] AS top_category, f[10]::BIGINT AS orders_placed,
       f[11]::BIGINT AS orders_delivered, f[12]::BIGINT AS orders_cancelled, record_id, first_run
FROM {{exported_records}} WHERE file_kind = 'inventory_summary'
