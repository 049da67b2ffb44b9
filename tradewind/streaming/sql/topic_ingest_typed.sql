-- The messages that have an id and a time, and in which every field that is there could be read.
WITH identified AS (FROM {{decoded_messages}} WHERE event_id IS NOT NULL AND event_ts IS NOT NULL),
routed AS (
    SELECT doc, message_id, topic, event_id, event_ts, user_id, action, product_id, category, price, device, country,
           session_id,
           ['user_id', 'action', 'product_id', 'category', 'price', 'device', 'country', 'session_id'] AS fields
    FROM identified WHERE topic = 'shop.user.behavior'
    UNION ALL BY NAME
    SELECT doc, message_id, topic, event_id, event_ts, order_id, user_id, product_id, category, quantity, unit_price,
           order_total, status, warehouse_id,
           ['order_id', 'user_id', 'product_id', 'category', 'quantity', 'unit_price', 'order_total', 'status',
            'warehouse_id'] AS fields
    FROM identified WHERE topic = 'shop.orders'
    UNION ALL BY NAME
    SELECT doc, message_id, topic, event_id, event_ts, payment_id, order_id, user_id, amount, currency, payment_method,
           status, account_age_days,
           ['payment_id', 'order_id', 'user_id', 'amount', 'currency', 'payment_method', 'status',
            'account_age_days'] AS fields
    FROM identified WHERE topic = 'shop.payments'
)
SELECT * EXCLUDE (doc, fields) FROM routed
WHERE list_bool_and(list_transform(
    fields, lambda field: (doc ->> field) IS NULL OR (to_json(routed) ->> field) IS NOT NULL))
