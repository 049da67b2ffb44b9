-- The alerts of a detector that starts at the earliest payment.
SELECT event_id, received_at, alert_id, severity, user_id, amount FROM {{payment_alerts}}
