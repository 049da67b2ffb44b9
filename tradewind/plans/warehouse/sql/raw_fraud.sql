-- The well-formed alerts, with the first of the three replayed runs that sees each.
SELECT f[2] AS alert_id, f[1]::TIMESTAMP AS alert_time, f[3] AS rule, f[4] AS severity, f[5] AS user_id,
       f[6] AS payment_id, f[7] AS order_id, f[8]::DOUBLE AS amount, f[9] AS detail, record_id, landed_at, first_run
FROM {{exported_records}} WHERE file_kind = 'fraud_alerts'
