-- Alerted payments per severity.
SELECT severity, count(*) AS alert_count FROM {{latest_payment_alerts}} GROUP BY severity
