-- The latest alert of each payment.
SELECT * FROM {{payment_alerts}}
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY event_ts DESC, event_id DESC) = 1
