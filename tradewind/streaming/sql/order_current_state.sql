-- The latest state of every order.
SELECT order_id, status, event_ts AS updated_at,
       min(event_ts) FILTER (status = 'placed') OVER (PARTITION BY order_id) AS placed_at,
       user_id, product_id, quantity, order_total, warehouse_id
FROM {{staged_events}}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, stage DESC, event_id DESC) = 1
