-- All exported alerts, newest first, formatted for display.
SELECT record_id, row_number() OVER (ORDER BY alert_time DESC NULLS LAST, record_id DESC) AS row_no,
       strftime(alert_time, '%H:%M:%S') AS time_text,
       CASE severity WHEN 'HIGH' THEN '🔴' WHEN 'MEDIUM' THEN '🟠' WHEN 'LOW' THEN '🟡' ELSE '⚪' END || ' ' || severity
           AS severity_text,
       rule, user_id, format('Rs.{:,}', round_even(amount, 0)::BIGINT) AS amount_text
FROM {{raw_fraud}}
