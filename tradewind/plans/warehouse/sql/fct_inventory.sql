-- The fully rebuilt inventory fact.
SELECT * FROM {{raw_inventory}}
QUALIFY row_number() OVER (PARTITION BY inventory_time, order_events ORDER BY record_id DESC) = 1
