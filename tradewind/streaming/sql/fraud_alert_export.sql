-- The exported alerts.
SELECT event_ts AS alert_time, alert_id, rule, severity, user_id, payment_id, order_id, amount, detail
FROM {{payment_alerts}}
