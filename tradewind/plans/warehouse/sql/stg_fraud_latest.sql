-- The latest export of each alert, which is also the fully rebuilt fraud fact.
SELECT * EXCLUDE (record_id, landed_at, first_run) FROM {{raw_fraud}}
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY alert_time DESC NULLS LAST, record_id DESC) = 1
